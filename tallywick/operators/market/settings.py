"""Candle job parameters and their validation."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallywick.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS

# Regular trading session in HHmm format. The open is inclusive and the close is exclusive.
SESSION_OPEN_TIME = "1000"
SESSION_CLOSE_TIME = "1800"


def parse_date(text: str) -> date:
    """Parse a date in ``yyyyMMdd`` format."""
    try:
        if re.fullmatch("[0-9]{8}", text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is no real date: {error}") from None
    raise ValueError(f"{text!r} is no date written yyyyMMdd")


def parse_time_of_day(text: str) -> int:
    """Parse an ``HHmm`` time into milliseconds since midnight. ``2400`` is the end of the day."""
    if re.fullmatch("[0-9]{2}[0-5][0-9]", text):
        millis = int(text[:2]) * HOUR_MS + int(text[2:]) * MINUTE_MS
        if millis <= DAY_MS:
            return millis
    raise ValueError(f"{text!r} is no time of day written HHmm")


def validate_width(width_ms: int) -> None:
    """Raise ``ValueError`` if the candle width is not positive."""
    if width_ms <= 0:
        raise ValueError(f"the candle width must be positive, not {width_ms}")


def validate_regex(spark: SparkSession, pattern: str) -> None:
    """Validate a regex with Spark, since Java's syntax differs from Python's. Does not trigger a Spark job."""
    try:
        spark.sql(
            "SELECT symbol RLIKE ? FROM VALUES '' AS t(symbol)", [pattern]
        ).first()
    except PySparkException:
        raise ValueError(f"{pattern!r} is no regular expression") from None


@dataclass(frozen=True)
class CandleSettings:
    """Parameters of a candle job. The date and time ranges are start-inclusive and end-exclusive.

    Settings files and saved settings depend on these defaults, so a job over trades from 2020 onwards
    must set ``date_to`` explicitly, or pass None for no upper bound.
    """

    width_ms: int = 3_600_000
    securities: str = ".*"
    date_from: str | None = "19000101"
    date_to: str | None = "20200101"
    time_from: str = SESSION_OPEN_TIME
    time_to: str = SESSION_CLOSE_TIME

    def validate(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` for the first invalid setting."""
        validate_width(self.width_ms)
        validate_regex(spark, self.securities)
        for date_bound in (self.date_from, self.date_to):
            if date_bound is not None:
                parse_date(date_bound)
        parse_time_of_day(self.time_from)
        parse_time_of_day(self.time_to)
