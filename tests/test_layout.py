"""The library and its tests stand on their own."""

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def _imports(path: Path) -> set[str]:
    tree = ast.parse(path.read_text())
    out = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            out |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            out.add(node.module.split(".")[0])
    return out


def test_library_names_no_data_folder():
    for p in (ROOT / "huddle").rglob("*"):
        if p.suffix in (".py", ".sql"):
            assert "/root/" not in p.read_text(), p
