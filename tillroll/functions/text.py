"""Helpers for cleaning manually entered text."""

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace. Nulls are preserved and blank strings become ''."""
    # Trimming by a character set is slow, and most values start and end with visible ASCII.
    has_visible_ascii_ends = " AND ".join(
        f"substring(cast({text} AS binary), {pos}, 1) BETWEEN X'21' AND X'7E'"
        for pos in (1, -1)
    )
    return f"if({has_visible_ascii_ends}, {text}, btrim({text}, '{WHITE_SPACE}'))"
