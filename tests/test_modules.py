"""No module defines a name twice, so that no later copy hides an earlier one."""

import ast
from collections import Counter
from pathlib import Path

import pytest

import foldframe

MODULES = sorted(Path(foldframe.__file__).parent.rglob("*.py"))


@pytest.mark.parametrize("path", MODULES, ids=lambda p: p.stem)
def test_definitions_are_unique(path):
    names = Counter(n.name for n in ast.parse(path.read_text()).body if isinstance(n, (ast.FunctionDef, ast.ClassDef)))
    assert not [name for name, times in names.items() if times > 1]
