"""CLI entry point for the corpus queries."""

from barwright.cli import Group, main
from barwright.llm import queries

main(offered={"query": Group("Run a corpus operator on a data folder.", (queries,))})
