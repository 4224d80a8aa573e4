"""Random numbers that depend only on a row's key.

``rand``, ``sample`` and ``randomSplit`` depend on partitioning and row order, so a retried task
can put a row on both sides of a split. A hash of the key gives the same draw everywhere.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

DEFAULT_SEED = 5043


def uniform_draw(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1). Draws for different purposes or seeds are independent."""
    return shiftrightunsigned(xxhash64(lit(f"{purpose}:{seed}"), key), 11) / float(
        2**53
    )


def md5_uniform_draw(text: Column) -> Column:
    """A number in [0, 1) that any tool can reproduce: the first 32 bits of the text's MD5."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("bigint") / float(2**32)


def event_key() -> Column:
    """A key shared by the rows of one event. A row without an event id is an event of its own."""
    event_id = col("sampling_event_id")
    return struct(event_id, when(event_id.isNull(), col("row_id")))
