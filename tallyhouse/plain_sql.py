"""What each job returns, stated a second time in plain DuckDB SQL.

The statements lie in an ``sql`` folder beside the code that they restate, and the tests compare the
two. They favor being obviously right over being fast, and no job uses them. A file may start with
lines ``-- uses: a, b`` that name other files, which it can then read like tables.
``$white_space`` stands for the characters that trimming strips.
"""

from collections.abc import Mapping
from pathlib import Path

from tallyhouse.functions.text import WHITE_SPACE

PACKAGE_ROOT = Path(__file__).parent

_USES_DIRECTIVE = "-- uses:"


def find_sql_files(*roots: Path) -> dict[str, Path]:
    """The statement files of the packages under some folders, by the name of what they compute."""
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, files: Mapping[str, Path] | None = None) -> str:
    """One self-contained query over the source tables, with all that it uses in a WITH clause."""
    files = files or find_sql_files(PACKAGE_ROOT)
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = files[part].read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for used in line.removeprefix(_USES_DIRECTIVE).split(","):
                    include(used.strip())
        parts.setdefault(part, text)

    include(name)
    tables = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {tables}\nSELECT * FROM {name}".replace(
        "$white_space", f"'{WHITE_SPACE}'"
    )
