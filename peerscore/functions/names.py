"""Name normalization: display cleaning and identity match keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import WHITE_SPACE


def clean_name(name: Column | str) -> Column:
    """Title-case every maximal run of Unicode letters, then drop every period.

    The name is split after each non-letter, so every piece is a run of letters
    followed by at most one other character; each piece gets an upper-case first
    character and a lower-case rest. ``McTelvin`` becomes ``Mctelvin``, ``III``
    becomes ``Iii`` and ``D.J.`` becomes ``DJ``.
    """
    n = F.col(name) if isinstance(name, str) else name
    pieces = F.split(n, r"(?<=\P{L})")
    titled = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(n.isNotNull(), F.translate(F.array_join(titled, ""), ".", ""))


def _accent_table() -> tuple[str, str]:
    """Single-character accent folds for Latin letters, built from canonical decomposition."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_FROM, _ACCENT_TO = _accent_table()


def fold_accents(text: Column | str) -> Column:
    """Remove accents: fold precomposed Latin letters and drop combining marks."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.translate(t, _ACCENT_FROM, _ACCENT_TO), r"\p{M}", "")


def match_key(name: Column | str) -> Column:
    """Identity match key: accents removed, lower case, periods removed, white space trimmed and collapsed."""
    n = F.col(name) if isinstance(name, str) else name
    folded = F.lower(fold_accents(F.translate(n, ".", "")))
    return F.regexp_replace(F.trim(folded, F.lit(WHITE_SPACE)), r"\s+", " ")
