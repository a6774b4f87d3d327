"""Target-specific validation rules for events that parsed successfully."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.events import is_accepted, has_reading_key


@dataclass(frozen=True)
class ValidationPolicy:
    """Validation rules for events. Events that fail a rule are quarantined.

    ``identified`` requires a non-null turbine_id and ts. ``max_delay`` requires the publish time
    to be between 0 and that many seconds after the event time. Unlike a watermark, this check
    depends only on the message itself, not on which messages were read before it.
    ``nul_free`` rejects a turbine_id containing NUL, which some databases cannot store.
    """

    identified: bool = False
    max_delay: float | None = None
    nul_free: bool = False

    def apply(self, parsed_df: DataFrame) -> DataFrame:
        """Set ``reason`` to unidentified, future_dated, late or unstorable where a rule fails."""
        reason = F.when(~is_accepted(), F.col("reason"))
        if self.identified:
            reason = reason.when(~has_reading_key(), "unidentified")
        if self.max_delay is not None:
            delay = clock.seconds_between("ts", "broker_ts")
            reason = reason.when(delay < 0, "future_dated").when(
                delay > self.max_delay, "late"
            )
        if self.nul_free:
            reason = reason.when(F.col("turbine_id").contains("\0"), "unstorable")
        return parsed_df.withColumn("reason", reason)


LOADABLE = ValidationPolicy()
IDENTIFIED = ValidationPolicy(identified=True)
NOT_FUTURE_DATED = ValidationPolicy(identified=True, max_delay=math.inf)
TIMELY = ValidationPolicy(identified=True, max_delay=clock.HOUR)
