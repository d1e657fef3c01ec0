"""Telling rows that share their key with another row from those that have it to themselves.

Merging and de-duplicating only concern keys that occur more than once. Where most rows of a large table have their key
to themselves, these can stay where they are, and only the others have to meet.

Keys are a group and a number within it, such as a playlist and a position. Each 16 neighbouring numbers of a group are
counted and marked in one long: a key is repeated among them exactly if there are more rows than marks. The runs found
are noted in a table of bits of a fixed size, which every task gets. Two runs may fall on one bit. Then some rows
are taken for repeated that aren't, never the other way round.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2**19  # of 64 bits each
RUN = 4  # low bits of a number that neighbours differ in


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))


def _place(group: str, number: str) -> Column:
    return F.xxhash64(F.col(group).cast("long"), F.shiftright(F.col(number).cast("long"), RUN))


def _word(place: Column) -> Column:
    return F.pmod(F.shiftright(place, 6), F.lit(WORDS))


def repeated_keys(tables: Sequence[DataFrame]) -> DataFrame:
    """The table of bits for the keys that occur more than once in all ``tables`` together. Each has two columns, the
    group and the number. Keys with a NULL are left out."""
    keys = functools.reduce(DataFrame.unionAll, [t.toDF("_group", "_number") for t in tables]).dropna()
    found = (keys.groupBy("_group", F.shiftright("_number", RUN).alias("_part"))
                 .agg(F.count(F.lit(1)).alias("_rows"), F.bit_or(_bit(F.col("_number"))).alias("_marks"))
                 .where(F.col("_rows") > F.bit_count("_marks")))
    place = F.xxhash64(F.col("_group").cast("long"), F.col("_part").cast("long"))
    return found.groupBy(_word(place).alias("_word")).agg(F.bit_or(_bit(place)).alias("_bits"))


def split(rows: DataFrame, repeated: DataFrame, group: str, number: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose key may be a repeated one or has a NULL, and those that certainly have theirs to themselves."""
    place = _place(group, number)
    looked_up = rows.join(F.broadcast(repeated), _word(place) == F.col("_word"), "left")
    alone = (F.col(group).isNotNull() & F.col(number).isNotNull()
             & (F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(_bit(place)) == 0))
    return looked_up.where(~alone).select(*rows.columns), looked_up.where(alone).select(*rows.columns)
