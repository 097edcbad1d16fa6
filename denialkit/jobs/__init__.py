"""Runnable jobs.  Each public job takes ``(spark, data_dir)`` where ``data_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """Text of a reference SQL file shipped beside the jobs (``<name>.sql``).

    ``{{other}}`` inside a file stands for the query of ``other.sql`` as a
    parenthesized subquery.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = sql_text(text[start + 2:end].strip())
        text = text[:start] + "(\n" + inner + "\n)" + text[end + 2:]
    return text
