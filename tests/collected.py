"""Results as plain rows, for comparison in tests."""


def rows(df, order=None):
    """Collected rows as dicts, sorted by ``order`` columns (NULLs first)."""
    out = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[c] is not None, r[c]) for c in order))
    return out
