"""Tests that every CLI command and query is documented."""

from pathlib import Path

from tallyrisk.cli import COMMANDS
from tallyrisk.queries.catalogue import QUERIES

ROOT = Path(__file__).parents[1]


def test_every_command_is_in_the_readme():
    readme = (ROOT / "README.md").read_text()
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []


def test_every_query_is_listed_with_its_summary():
    query_docs = (ROOT / "docs" / "queries.md").read_text()
    lines = [
        f"| `{name}` | {query.__doc__.splitlines()[0]} |"
        for name, query in QUERIES.items()
    ]
    assert [line for line in lines if line not in query_docs] == []
