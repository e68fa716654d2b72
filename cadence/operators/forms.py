"""Posted forms read into typed columns, with every field error.

A form is declared as a list of fields.  Each declaration is compiled to column
expressions for the value and for its error, so a form is checked in one
projection.  A field that is absent or blank is missing: it gives '', 0 or false
(NULL for times), and an error only if it is required.  A value outside its
bounds or list is kept along with the error; one that can't be read counts as
missing.  All but text fields are read as written, spaces included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import text
from cadence.operators.payloads import DATETIME_LOCAL, DATETIME_MESSAGE, FLOAT_TEXT, INT64_TEXT
from cadence.operators.quality import AGG_VALUES, PERIOD_VALUES

TRUE_TEXTS = ["1", "t", "T", "true", "TRUE", "True"]
FALSE_TEXTS = ["0", "f", "F", "false", "FALSE", "False"]


@dataclass(frozen=True)
class Field:
    """A form field; ``kind`` is text, datetime, or one of Spark's number types or boolean."""

    name: str
    kind: str = "text"
    required: bool = False
    values: tuple[str, ...] = ()
    least: int | None = None
    most: int | None = None

    def _parsed(self, raw: Column) -> tuple[Column, Column, str]:
        """The value that was read (NULL if unreadable), the one for missing fields, and the message for unreadable ones."""
        if self.kind == "text":
            return text.trim_unicode(raw), F.lit(""), ""
        if self.kind == "boolean":
            return F.when(raw.isin(TRUE_TEXTS), F.lit(True)).when(raw.isin(FALSE_TEXTS), F.lit(False)), F.lit(False), "must be true/false"
        if self.kind == "datetime":
            layouts = ["yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd'T'HH:mm"]
            found = F.coalesce(*[F.try_to_timestamp(raw, F.lit(layout)) for layout in layouts]).cast("timestamp_ntz")
            return F.when(raw.rlike(DATETIME_LOCAL), found), F.lit(None).cast("timestamp_ntz"), DATETIME_MESSAGE
        whole = self.kind in ("int", "bigint")
        value = F.when(raw.rlike(INT64_TEXT if whole else FLOAT_TEXT), raw.try_cast(self.kind))
        return value, F.lit(0).cast(self.kind), "must be an integer" if whole else "must be a number"

    def read(self, raw: Column) -> tuple[Column, Column]:
        """The typed value, and 'name: message' for each error, joined by '; ' (NULL without errors)."""
        present = F.coalesce(text.trim_unicode(raw) != "", F.lit(False))
        value, missing, unreadable = self._parsed(raw)
        errors = [F.when(~present, F.lit("is required"))] if self.required else []
        if unreadable:
            errors.append(F.when(present & value.isNull(), F.lit(unreadable)))
        if self.values:
            errors.append(F.when(present & ~value.isin(*self.values), F.lit("must be one of: " + ", ".join(self.values))))
        if self.least is not None:
            errors.append(F.when(present & (value < self.least), F.lit(f"must be >= {self.least}")))
        if self.most is not None:
            errors.append(F.when(present & (value > self.most), F.lit(f"must be <= {self.most}")))
        named = [F.concat(F.lit(f"{self.name}: "), e) for e in errors]
        error = F.concat_ws("; ", *named) if named else F.lit("")
        return F.coalesce(F.when(present, value), missing).alias(self.name), F.when(error != "", error)


HABIT_FORM = [
    Field("name", required=True),
    Field("unit_label"),
    Field("agg", values=tuple(AGG_VALUES)),
    Field("target_per_period", "decimal(18,2)"),
    Field("per_log_default_qty", "decimal(12,2)"),
    Field("period", values=tuple(PERIOD_VALUES)),
    Field("week_start_dow", "int", least=0, most=6),
    Field("month_anchor_day", "int", least=1, most=28),
    Field("rolling_len_days", "int", least=1),
    Field("is_active", "boolean"),
]


def read_forms(forms: DataFrame, fields: list[Field], value_of: Callable[[str], Column], *keep: str) -> DataFrame:
    """The columns ``keep``, one typed column for each field, and ``errors``: all field errors as one text, NULL without any.

    ``value_of`` gives a field's text from its name, such as an entry of a map
    or a field of an encoded body.
    """
    read = [field.read(value_of(field.name)) for field in fields]
    errors = F.concat_ws("; ", *[error for _, error in read])
    return forms.select(*keep, *[value for value, _ in read], F.when(errors != "", F.concat(F.lit("invalid input: "), errors)).alias("errors"))
