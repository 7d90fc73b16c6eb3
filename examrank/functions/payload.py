"""Reading the JSON answer payload of a sheet, entirely with Spark built-ins.

A payload is *valid* when it is strict JSON text (RFC 8259) with optional
surrounding JSON white space.  Spark's parser stops after the first complete
value, so ``[1] x`` would pass.  The payload is therefore parsed as the first of
two elements of an array, ``[<payload>,"<hash of the payload>"]``.  Text after
the value would change the number of elements or cut the hash off, and a payload
can't hold its own hash.  Strict JSON allows repeated object keys, so the session
must let the parser accept them (last one wins, see :func:`allow_repeated_keys`).

The parser would turn ``7.0`` into ``7``.  So where a payload may hold such numbers,
each number is wrapped before the parse, as ``{"_number":"7.0"}``, and keeps its
text; a payload that itself uses the key ``_number`` for a text is read as if that
were a number.  Each payload is parsed once.

Elements of an answer array are read with ``variant_get``; an element is
*usable* when it is an object whose ``no_soal`` is an integral number or a
string of decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Payload states, in the order a payload is checked.
MISSING, INVALID, NOT_ARRAY, ARRAY = "missing", "invalid", "not_array", "array"

_INT_TEXT = r"^-?[0-9]+\z"
_FRACTION = r"^-?[0-9]+\.[0-9]*[1-9][0-9]*\z"
_WRAPPED = "$._number"
# Found wherever a number would not keep its text: fractions, exponents, negative zero and very long integers.
_UNUSUAL = r"[-0-9](?:[.eE]|(?<=-)0|[0-9]{17})"
# A member that holds an object or array.
_NESTED = r":[ \t\r\n]*[\[{]"
# The next number after whatever is not one: white space, punctuation, words and whole strings.
_NEXT_NUMBER = (r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)')


def allow_repeated_keys(spark: SparkSession | None = None) -> None:
    """Let ``parse_json`` accept objects that repeat a key, as strict JSON does."""
    spark = spark or SparkSession.active()
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Spark's parser refuses longer numbers and strings unless told.  Payloads may have 1,000 nested levels, beside
# the two added here: deeper values overflow the stack of the task, which ends the executor.
_STRICT = {"maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1), "maxNestingDepth": "1002",
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def opened(payload: Column) -> Column:
    """array<variant>: the payload's value alone; NULL when the payload is NULL or not valid JSON."""
    allow_repeated_keys()
    seal = F.lpad(F.hex(F.xxhash64(payload)), 16, "0")
    numbers = F.when(payload.rlike(_UNUSUAL), F.regexp_replace(payload, _NEXT_NUMBER, r'$1{"_number":"$2"}')).otherwise(payload)
    both = array_of(F.from_json(F.concat(F.lit("["), numbers, F.lit(',"'), seal, F.lit('"]')), "variant", _STRICT))
    # The filter names the parsed array, so that it is worked out once.
    whole = F.filter(F.array(both), lambda b: (F.size(b) == 2) & (F.try_variant_get(F.get(b, F.lit(1)), "$", "string") == seal))
    return F.get(F.transform(whole, lambda b: F.slice(b, 1, 1)), F.lit(0))


def is_valid(payload: Column) -> Column:
    """True when the payload is strict JSON text; NULL and '' are not valid."""
    return opened(payload).isNotNull()


def is_blank(payload: Column) -> Column:
    return payload.isNull() | (payload == F.lit(""))


def state(payload: Column, value: Column | None = None) -> Column:
    """One of 'missing', 'invalid', 'not_array', 'array'; ``value`` is the payload :func:`opened`, when the caller keeps it."""
    value = opened(payload) if value is None else value
    return (
        F.when(is_blank(payload), F.lit(MISSING))
        .when(value.isNull(), F.lit(INVALID))
        .when(elements_of(value).isNull(), F.lit(NOT_ARRAY))
        .otherwise(F.lit(ARRAY))
    )


def elements(payload: Column) -> Column:
    """The top-level array as ``array<variant>``; NULL for any other value."""
    return elements_of(opened(payload))


def elements_of(value: Column) -> Column:
    """The elements of an :func:`opened` payload; NULL unless it is an array."""
    return array_of(F.get(value, F.lit(0)))


def array_of(variant: Column) -> Column:
    return F.try_variant_get(variant, "$", "array<variant>")


def plain_members(payload: Column, names: tuple[str, ...]) -> Column:
    """The elements of a plain array as structs of members, all as text; NULL for any payload that is not plain.

    An array is plain if it is valid, its elements are objects or null, and it has no nested members and no numbers
    of unusual form.  Then one parse with a schema yields what :func:`opened` and :func:`members` do, in a third of
    the time.  As there, a second value with the payload's hash shows that the payload is one whole value."""
    seal = F.lpad(F.hex(F.xxhash64(payload)), 16, "0")
    kind = f"array<array<struct<{', '.join(f'{n}: string' for n in names)}>>>"
    both = F.from_json(F.concat(F.lit("["), payload, F.lit(f',[{{"{names[0]}":"'), seal, F.lit('"}]]')), kind, _STRICT)
    # The filter names the parsed array, so that it is worked out once.
    whole = F.filter(F.array(both), lambda b: (F.size(b) == 2) & (F.get(F.get(b, F.lit(1)), F.lit(0))[names[0]] == seal))
    return F.when(~payload.rlike(_UNUSUAL) & ~payload.rlike(_NESTED), F.get(F.get(whole, F.lit(0)), F.lit(0)))


def members(payload: Column, value: Column, integers: tuple[str, ...], texts: tuple[str, ...]) -> Column:
    """The elements of an :func:`opened` payload as structs of members; NULL unless the payload is an array.

    ``texts`` are read as :func:`scalar_text`; ``integers`` are text too, for :func:`integer_in`.  One cast reads all
    members of all elements, which is twice as fast as one by one.  Only payloads with nested members or numbers of
    unusual form need the slower way."""
    at_once = F.try_variant_get(F.get(value, F.lit(0)), "$", f"array<struct<{', '.join(f'{n}: string' for n in (*integers, *texts))}>>")
    one_by_one = F.transform(elements_of(value), lambda e: F.struct(
        *(integral(field(e, n), "bigint").cast("string").alias(n) for n in integers), *(scalar_text(field(e, n)).alias(n) for n in texts)))
    return F.when(payload.rlike(_UNUSUAL) | payload.rlike(_NESTED), one_by_one).otherwise(at_once)


def integer_in(text: Column, target: str = "int") -> Column:
    """The integer that decimal digits stand for; NULL for other text or out of range of ``target``."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast(target))


def field(element: Column, name: str) -> Column:
    """A member of an element object as VARIANT (NULL when absent)."""
    return F.try_variant_get(element, f"$.{name}", "variant")


def scalar_text(value: Column) -> Column:
    """Decoded text of a JSON string, JSON text of a number or boolean, and
    NULL for a missing member, ``null``, an object or an array."""
    js = F.to_json(value)
    return (
        F.when(js.startswith('"'), F.try_variant_get(value, "$", "string"))
        .when(js.rlike("^[-0-9tf]"), js)
        .otherwise(F.try_variant_get(value, _WRAPPED, "string"))
    )


def integral(value: Column, target: str = "int") -> Column:
    """Integer held by a JSON number with an integral value or by a string of
    decimal digits; NULL for anything else or out of range of ``target``."""
    js = F.to_json(value)
    text = F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, _WRAPPED, "string")
    as_double = number.try_cast("double")
    return (
        F.when(js.rlike(_INT_TEXT), js.try_cast(target))
        .when(js.startswith('"'), F.when(text.rlike(_INT_TEXT), text.try_cast(target)))
        .when(number.rlike(_FRACTION), F.lit(None).cast(target))  # a double would round a long fraction away
        .when(as_double == F.floor(as_double), number.try_cast("decimal(38,0)").try_cast(target))
    )
