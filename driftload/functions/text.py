"""Text expressions for data members: decoding, line ends, header names, fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTF-8 byte-order mark EF BB BF, as three Latin-1 characters.
LATIN1_BOM = "ï»¿"


@dataclass(frozen=True)
class DumpFormat:
    """How the data members of a dump are written.

    Fields are separated by ``separator`` and quoted with ``quote`` when they hold
    a separator, a quote (doubled) or a line break; an unquoted ``null_token`` is
    null. The bytes are decoded with ``encoding``. A sidecar lists its columns as
    objects with the keys ``name_key`` and ``type_key``, compared in lower case.
    ``dialect`` names the type map; without one the archive's file name decides.
    """

    separator: str = "|"
    quote: str = "`"
    null_token: str = "NULL"
    encoding: str = "ISO-8859-1"
    sidecar_extension: str = "json"
    data_extension: str = "dat"
    name_key: str = "column_name"
    type_key: str = "column_type"
    dialect: str | None = None

    def __post_init__(self):
        if len(self.separator) != 1 or len(self.quote) != 1 or self.separator == self.quote:
            raise ValueError("separator and quote must be two different single characters")
        if self.separator in "\r\n" or self.quote in "\r\n":
            raise ValueError("separator and quote cannot be line-break characters")


def _rx(ch: str) -> str:
    """A single character escaped for a Java regular expression."""
    return ch if ch.isalnum() else "\\" + ch


@dataclass(frozen=True)
class DumpFormats:
    """The dump format of each application (the first token of an archive's file name).

    One entry per application of a company, so it is kept on the driver and becomes
    part of the expressions. Applications without an entry use ``default``.
    """

    by_app: dict[str, DumpFormat]
    default: DumpFormat = DumpFormat()

    def value(self, app: Column, field: str) -> Column:
        """A field of the format of each row's application."""
        out = F.lit(getattr(self.default, field)).cast("string")
        for name, fmt in self.by_app.items():
            out = F.when(app == name, F.lit(getattr(fmt, field)).cast("string")).otherwise(out)
        return out

    def distinct(self, *fields: str) -> list[tuple[DumpFormat, Column]]:
        """One format for each distinct combination of fields, and which values of a column ``app`` have it."""
        groups: dict[tuple, list[str]] = {}
        for name, fmt in self.by_app.items():
            groups.setdefault(tuple(getattr(fmt, x) for x in fields), []).append(name)
        named = F.coalesce(F.col("app").isin(*self.by_app), F.lit(False)) if self.by_app else F.lit(False)
        common = tuple(getattr(self.default, x) for x in fields)
        like_default = F.coalesce(F.col("app").isin(*groups.pop(common, [])), F.lit(False))
        others = [(self.by_app[apps[0]], F.col("app").isin(*apps)) for apps in groups.values()]
        return [(self.default, ~named | like_default), *others]


class RecordPatterns:
    """Java regular expressions describing records of one dump format.

    A field is quoted only when it starts with the quote character; it then runs
    to the next quote that is not doubled, and must be followed by a separator or
    the end of the record. Any other field runs to the next separator.
    """

    def __init__(self, fmt: DumpFormat):
        q, s = _rx(fmt.quote), _rx(fmt.separator)
        inside = f"[^{q}]*+(?:{q}{q}[^{q}]*+)*+"
        quoted = f"{q}{inside}{q}"
        plain = f"[^{q}{s}][^{s}]*+"
        field = f"(?:{quoted}|{plain})?"
        fields = f"{field}(?:{s}{field})*+"
        # Line transitions: a line read from the start of a field (outside quotes)
        # or from inside an open quoted field, ending outside or inside a quote.
        self.outside_to_outside = f"^{fields}\\z"
        self.outside_to_inside = f"^(?:{field}{s})*+{q}{inside}\\z"
        self.inside_to_inside = f"^{inside}\\z"
        self.inside_to_outside = f"^{inside}{q}(?:{s}{fields})?\\z"
        self.inside_to_reopened = f"^{inside}{q}{s}(?:{field}{s})*+{q}{inside}\\z"
        # One match per field of a well-formed record prefixed with a separator.
        self.field_token = f"{s}({quoted}|[^{s}]*+)"


def decode_text(raw: Column, fmt: DumpFormat = DumpFormat()) -> Column:
    """Decode bytes with the dump encoding (Latin-1 maps every byte to one character)."""
    return F.decode(raw, fmt.encoding)


def normalise_line(text: Column) -> Column:
    """Drop a final CR and turn every other CR into a line feed."""
    return F.regexp_replace(F.regexp_replace(text, "\r\\z", ""), "\r", "\n")


def header_names(header_text: Column, fmt: DumpFormat = DumpFormat()) -> Column:
    """Ordered, normalised column names of a header line.

    A leading byte-order mark and a trailing CR are dropped; each name loses its
    quote characters and surrounding spaces and is lower-cased. Empty and
    repeated names are kept.
    """
    line = F.regexp_replace(F.regexp_replace(header_text, "^" + LATIN1_BOM, ""), "\r\\z", "")
    parts = F.split(line, _rx(fmt.separator))
    return F.transform(parts, lambda x: F.lower(F.trim(F.replace(x, F.lit(fmt.quote), F.lit("")))))


def record_fields(record_text: Column, fmt: DumpFormat = DumpFormat()) -> Column:
    """Split a well-formed record into its fields.

    Quoted fields lose their quotes and have doubled quotes undone; an unquoted
    null token becomes null; everything else is kept verbatim, spaces included.
    """
    pats = RecordPatterns(fmt)
    tokens = F.regexp_extract_all(F.concat(F.lit(fmt.separator), record_text), F.lit(pats.field_token), 1)
    q = fmt.quote

    def unquote(tok: Column) -> Column:
        inner = tok.substr(F.lit(2), F.length(tok) - 2)
        return (
            F.when(tok == fmt.null_token, F.lit(None).cast("string"))
            .when(tok.startswith(q), F.replace(inner, F.lit(q + q), F.lit(q)))
            .otherwise(tok)
        )

    return F.transform(tokens, unquote)
