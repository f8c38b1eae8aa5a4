"""Path and text normalisation as column functions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, carriage returns and tabs included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strip_file_uri(c: str | Column) -> Column:
    """Drop a leading 'file://' (keeps the path's own leading '/')."""
    return F.regexp_replace(_col(c), r"^file://", "")


def strip_file_scheme(c: str | Column) -> Column:
    """Drop a leading 'file://' or else 'file:'."""
    return F.regexp_replace(_col(c), r"^file:(//)?", "")


def file_name(c: str | Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(c), "/", -1)


def is_hidden_name(c: str | Column) -> Column:
    """Names a directory scan skips: starting with '_' or '.'."""
    name = file_name(c)
    return name.startswith("_") | name.startswith(".")


@F.arrow_udf(T.StringType())
def _nfc(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, form="NFC")


def nfc(c: str | Column) -> Column:
    """Unicode NFC form, computed on whole Arrow batches."""
    return _nfc(_col(c))


def glob_to_regex(glob: str) -> str:
    """A file-name glob ('*', '?', '[...]') as an anchored Java regex."""
    out, i = ["^"], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
        i += 1
    out.append("$")
    return "".join(out)


def manifest_path(entry: str | Column) -> Column:
    """A requested path from a raw manifest line, or null for a skipped line
    (null, empty after trimming, or a '# comment').  Trims white space, drops a
    leading 'file://' or 'file:', and applies Unicode NFC."""
    t = trim_space(entry)
    keep = t.isNotNull() & (F.length(t) > 0) & ~t.startswith("#")
    return F.when(keep, nfc(strip_file_scheme(t)))
