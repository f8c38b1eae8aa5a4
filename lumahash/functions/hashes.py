"""Column functions on hashes, built from Spark's own expressions.

A hash of k*k bits is exchanged in four forms:

* ``bits``: array<int>, one 0/1 per position, position 0 first;
* ``text``: the printed bit list ``[b0 b1 ...]``, single spaces, one line;
* ``hex``: lowercase hex, position 0 most significant, left-padded with zero
  bits to whole digits;
* ``words``: array<bigint>, 64 positions per word read big-endian as two's
  complement, left-padded with zero bits to whole words.

All conversions run in the JVM; nothing here calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_digits(nbits: int | Column) -> Column:
    """Number of hex digits that hold nbits bits: ceil(nbits / 4)."""
    n = F.lit(nbits) if isinstance(nbits, int) else nbits
    return F.floor((n + 3) / 4).cast("int")


def hex_to_words(hex_col: str | Column) -> Column:
    """Hex to signed 64-bit words, most significant first."""
    h = F.lower(_col(hex_col))
    nwords = F.floor((F.length(h) + 15) / 16).cast("int")
    padded = F.lpad(h, nwords * 16, "0")
    return F.when(
        h.isNotNull(),
        F.transform(
            F.sequence(F.lit(0), nwords - 1),
            lambda i: F.conv(padded.substr(i * 16 + 1, F.lit(16)), 16, -10).cast("bigint"),
        ),
    )


def words_to_hex(words: str | Column, nbits: int = 256) -> Column:
    """Words back to hex of ceil(nbits / 4) digits."""
    ndig = (nbits + 3) // 4
    full = F.array_join(F.transform(_col(words), lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")
    return _right(full, ndig)


def _right(s: Column, n: int) -> Column:
    return s.substr(F.length(s) - n + 1, F.lit(n))


def hex_to_bitstring(hex_col: str | Column, nbits: int | Column) -> Column:
    """Hex to a '0'/'1' string of the low ``nbits`` bits (left padding dropped)."""
    h = _col(hex_col)
    n = F.lit(nbits) if isinstance(nbits, int) else nbits
    full = F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(h)),
                    lambda i: F.lpad(F.conv(h.substr(i, F.lit(1)), 16, 2), 4, "0")),
        "",
    )
    return F.when(F.length(h) > 0, full.substr(F.length(full) - n + 1, n))


def bitstring_to_hex(bits: str | Column) -> Column:
    """A '0'/'1' string (position 0 first) to lowercase hex, left-padded to whole digits."""
    b = _col(bits)
    ndig = F.floor((F.length(b) + 3) / 4).cast("int")
    padded = F.lpad(b, ndig * 4, "0")
    return F.when(
        F.length(b) > 0,
        F.lower(F.array_join(
            F.transform(F.sequence(F.lit(0), ndig - 1),
                        lambda i: F.conv(padded.substr(i * 4 + 1, F.lit(4)), 2, 16)),
            "")),
    )


def hex_to_bits(hex_col: str | Column, nbits: int | Column = 256) -> Column:
    """Hex to array<int> of bits by position."""
    s = hex_to_bitstring(hex_col, nbits)
    return F.transform(F.split(s, ""), lambda c: c.cast("int"))


def bits_to_text(bits: str | Column) -> Column:
    """Bits as the printed list ``[0 1 1 ...]`` on one line."""
    return F.concat(F.lit("["), F.array_join(_col(bits), " "), F.lit("]"))


def text_to_bitstring(text: str | Column) -> Column:
    """Printed bit list (possibly wrapped over lines) to a '0'/'1' string."""
    return F.regexp_replace(_col(text), r"[\[\]\s]", "")


def hex_distance(a: str | Column, b: str | Column) -> Column:
    """Number of differing bits between two hex hashes of equal length."""
    return words_distance(hex_to_words(a), hex_to_words(b))


def words_distance(a: str | Column, b: str | Column) -> Column:
    """Number of differing bits between two word arrays of equal length."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda acc, v: acc + v,
    )


def bits_to_grid(bitstring: str | Column, k: int | Column) -> Column:
    """A '0'/'1' string of k*k bits to k rows of k ints; row r holds positions r*k .. r*k+k-1."""
    s = _col(bitstring)
    kk = F.lit(k) if isinstance(k, int) else k
    return F.transform(
        F.sequence(F.lit(0), kk - 1),
        lambda r: F.transform(F.sequence(F.lit(0), kk - 1),
                              lambda c: s.substr(r * kk + c + 1, F.lit(1)).cast("int")),
    )


def parse_stored_hash(value: str | Column, hash_size: str | Column) -> tuple[Column, Column]:
    """Parse a stored hash written as a printed bit list or as hex.

    Returns ``(hash_hex, error)``.  A value starting with '[' (after trimming)
    loses '[', ']' and all white space and must then be only 0/1 digits, bit 0
    first.  Otherwise it is trimmed and must be hex digits in either case,
    read big-endian with zero padding bits on top.  Either way it must carry
    exactly hash_size squared bits.  The result is lowercase hex of
    ceil(k*k / 4) digits.
    """
    v = _col(value)
    k = _col(hash_size)
    nbits = k * k
    ndig = F.floor((nbits + 3) / 4).cast("int")
    trimmed = F.regexp_replace(v, r"^\s+|\s+$", "")
    is_text = trimmed.startswith("[")
    bitstr = text_to_bitstring(trimmed)
    text_ok = bitstr.rlike("^[01]+$") & (F.length(bitstr) == nbits)
    hex_ok = trimmed.rlike("^[0-9a-fA-F]+$") & (F.length(trimmed) == ndig)
    pad = ndig * 4 - nbits
    lead = F.conv(trimmed.substr(F.lit(1), F.lit(1)), 16, 10).cast("int")
    pad_ok = F.when(pad == 0, F.lit(True)).otherwise(lead < F.pow(F.lit(2), F.lit(4) - pad))
    error = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(k.isNull() | (k < 1), F.lit("bad_size"))
        .when(is_text & ~bitstr.rlike("^[01]*$"), F.lit("bad_bits"))
        .when(is_text & ~text_ok, F.lit("wrong_length"))
        .when(~is_text & ~trimmed.rlike("^[0-9a-fA-F]+$"), F.lit("bad_hex"))
        .when(~is_text & ~hex_ok, F.lit("wrong_length"))
        .when(~is_text & ~pad_ok, F.lit("bad_padding"))
    )
    hex_out = F.when(error.isNull(),
                     F.when(is_text, bitstring_to_hex(bitstr)).otherwise(F.lower(trimmed)))
    return hex_out, error


def stored_hash_bitstring(value: str | Column, hash_size: str | Column) -> Column:
    """Bits of a stored hash for display: bracketed text loses brackets and white
    space; hex is trimmed and its left padding bits are dropped.  Null when the
    value holds other characters or a bit count other than hash_size squared."""
    v = _col(value)
    k = _col(hash_size)
    nbits = k * k
    trimmed = F.regexp_replace(v, r"^\s+|\s+$", "")
    is_text = trimmed.startswith("[")
    bitstr = text_to_bitstring(trimmed)
    ndig = F.floor((nbits + 3) / 4).cast("int")
    from_hex = hex_to_bitstring(trimmed, nbits)
    return (
        F.when(v.isNull() | k.isNull() | (k < 1), F.lit(None).cast("string"))
        .when(is_text, F.when(bitstr.rlike("^[01]+$") & (F.length(bitstr) == nbits), bitstr))
        .when(trimmed.rlike("^[0-9a-fA-F]+$") & (F.length(trimmed) == ndig), from_hex)
    )


FORMATS = ("bits", "text", "hex", "words")


def format_hash(hex_col: str | Column, style: str, hash_size: int = 16) -> Column:
    """A hex hash of hash_size squared bits in one of the exchanged forms:
    'bits' (array<int>), 'text' (printed bit list), 'hex' or 'words' (array<bigint>)."""
    nbits = hash_size * hash_size
    if style == "bits":
        return hex_to_bits(hex_col, nbits)
    if style == "text":
        return bits_to_text(hex_to_bits(hex_col, nbits))
    if style == "hex":
        return F.lower(_col(hex_col))
    if style == "words":
        return hex_to_words(hex_col)
    raise ValueError("style must be one of %s" % (FORMATS,))


def hash_grid(hex_col: str | Column, hash_size: int | Column = 16) -> Column:
    """A hex hash as hash_size rows of hash_size bits; null when the hex does not
    hold whole-digit hash_size squared bits."""
    h = _col(hex_col)
    k = F.lit(hash_size) if isinstance(hash_size, int) else hash_size
    fits = h.rlike("^[0-9a-fA-F]+$") & (F.length(h) == F.floor((k * k + 3) / 4))
    return F.when(fits, bits_to_grid(hex_to_bitstring(h, k * k), k))
