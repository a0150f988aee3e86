"""Number parsing and spelling as built-in column expressions.

Cells of sensor exports are read with the rules of Java's ``Double.valueOf``:
surrounding control characters and blanks are trimmed, decimal and
hexadecimal literals with an optional ``d``/``f`` suffix are accepted, and
``NaN`` / ``Infinity`` must be spelled exactly that way.  Spark's ``try_cast``
is more lenient (it also takes ``inf``, ``nan``, ``infinity``), so a regular
expression decides acceptance first and the cast only supplies the value.
Accepting one extra spelling would add a reading and shift every later
window of that sensor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java floating-point literal accepted by Double.valueOf (after trimming):
# signed decimal with optional exponent, signed hexadecimal with binary
# exponent, optional type suffix, or the words NaN / Infinity.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?("
    r"NaN|Infinity"
    r"|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
    r")$"
)

# Characters Java's String.trim() removes: every code point up to U+0020.
_JAVA_TRIM = "".join(map(chr, range(0x21)))


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020, as String.trim does."""
    return F.trim(col, F.lit(_JAVA_TRIM))


def parse_java_double(col: Column) -> Column:
    """Parse text as Double.valueOf would; null where Java would throw."""
    t = java_trim(col)
    return F.when(t.rlike(JAVA_DOUBLE_PATTERN), t.try_cast("double"))


def java_double_text(col: Column) -> Column:
    """Spell a double with the fewest digits that read back equal (``12.5``, ``1.0E7``, ``2.5E-4``, ``NaN``).

    Spark's string cast follows the JVM's formatter, which before version 19 gives some doubles more digits
    than needed, such as 9.999999999999999E22 for 1.0E23.  No two numbers of up to 15 digits are the same
    double, so only longer spellings can be shortened: the nearest numbers of 15 to 17 digits are read back.
    Where several are equally short, the one chosen may not be the closest.
    """
    text = col.cast("string")
    unsigned = F.ltrim(text, F.lit("-"))
    mantissa, power = F.split_part(unsigned, F.lit("E"), F.lit(1)), F.split_part(unsigned, F.lit("E"), F.lit(2))
    every = F.replace(mantissa, F.lit("."), F.lit(""))
    digits = F.ltrim(every, F.lit("0"))
    # the power of ten of the first digit
    first = F.coalesce(power.try_cast("int"), F.lit(0)) + F.instr(mantissa, ".") - 2 - F.length(every) + F.length(digits)

    def near(parts: Column) -> Column:
        """The numbers of 15 to 17 digits below and above, the nearer one first."""
        out = []
        for kept in (15, 16, 17):
            below = F.substring(parts.digits, 1, kept).try_cast("bigint")
            nearer = (F.substring(parts.digits, kept + 1, 1) >= "5").cast("int")
            out += [F.struct(F.lit(kept).alias("kept"), (below + up).cast("string").alias("digits"), parts.first.alias("first")) for up in (nearer, 1 - nearer)]
        return F.filter(F.array(*out), lambda n: (F.length(parts.digits) > n.kept) & reads_back(n))

    def reads_back(n: Column) -> Column:
        return F.concat(n.digits, F.lit("E"), n.first - n.kept + 1).try_cast("double") == F.abs(col)

    def spelled(n: Column) -> Column:
        return _placed(F.rtrim(n.digits, F.lit("0")), n.first + F.length(n.digits) - n.kept)

    # arrays of one element name what is used several times
    parts = F.array(F.struct(digits.alias("digits"), first.alias("first")))
    shorter = F.get(F.transform(F.flatten(F.transform(parts, near)), spelled), F.lit(0))
    shorter = F.concat(F.when(col < 0, "-").otherwise(""), shorter)
    return F.when(F.length(text) > 16, F.coalesce(shorter, text)).otherwise(text)


def _placed(digits: Column, first: Column) -> Column:
    """Digits with their point: plain from 0.001 to below ten million, otherwise with a power of ten."""

    def point(before: Column) -> Column:
        after = F.substr(digits, before + 1)
        return F.concat(F.rpad(F.substr(digits, F.lit(1), before), before, F.lit("0")), F.lit("."), F.when(after == "", "0").otherwise(after))

    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -first - 1), digits)
    return F.when(first.between(0, 6), point(first + 1)).when(first.between(-3, -1), small).otherwise(F.concat(point(F.lit(1)), F.lit("E"), first))
