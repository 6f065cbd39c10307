"""Tests that the documentation covers every job and feature."""

import re
from pathlib import Path

from basketcast.cli import discover_jobs
from basketcast.operators.matrices import FEATURES_A, SCALAR_FEATURES_B

ROOT = Path(__file__).parent.parent


def quoted_names(doc_path: str) -> set[str]:
    return set(re.findall(r"`([\w<>]+)`", (ROOT / doc_path).read_text()))


def test_readme_lists_every_job():
    assert discover_jobs().keys() - quoted_names("README.md") == set()


def test_data_dictionary_defines_every_feature():
    levels = ("product", "aisle", "department")
    documented = {
        name.replace("<level>", level)
        for name in quoted_names("docs/features.md")
        for level in levels
    }
    assert {*FEATURES_A, *SCALAR_FEATURES_B} - documented == set()
