"""Helpers of the text operator tests."""


def by_id(found, key="doc_id"):
    """Rows of a result by id, each without it."""
    rows = [row.asDict(recursive=True) for row in found.collect()]
    result = {row.pop(key): row for row in rows}
    assert len(result) == len(rows)
    return result
