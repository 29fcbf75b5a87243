"""Spellings of one name: texts that differ by accents, case, spaces or single typos, joined into one place each.

Texts one character apart are found without comparing all pairs: each text is indexed by what is left of it when one
character goes. Two texts of one length that agree without their i-th character differ in that one at most; a text that
another becomes without one character is one insertion away. Both finds are exact.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.text import encoded_key
from strata.operators.components import connected_components


def plain_form(text: str | None) -> str | None:
    """``text`` without accents, in lower case, with single spaces inside and none at either end."""
    if text is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(" +", " ", bare.lower()).strip(" ")


@F.pandas_udf(StringType())
def _plain_forms(texts: pd.Series) -> pd.Series:
    return texts.map(plain_form, na_action="ignore")


def one_character_apart(names: DataFrame, group: str, name: str) -> DataFrame:
    """Links (src, dst) between distinct ``name`` texts of a ``group`` that join all texts one character apart.

    Of texts that agree without their i-th character, each is linked with the smallest only. The index holds one
    entry per character of a distinct text, so it suits names, not documents.
    """
    texts = names.select(F.col(group).alias("g"), F.col(name).alias("t")).distinct()
    shorter = texts.filter(F.length("t") > 0).withColumn("i", F.explode(F.sequence(F.lit(1), F.length("t"))))
    shorter = shorter.withColumn("rest", F.expr("concat(substring(t, 1, i - 1), substring(t, i + 1))"))
    smallest = shorter.groupBy("g", "i", "rest").agg(F.min("t").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    replaced = shorter.join(smallest, ["g", "i", "rest"]).filter("t != dst").select("g", F.col("t").alias("src"), "dst")
    inserted = shorter.select("g", F.col("t").alias("src"), F.col("rest").alias("dst")).join(
        texts.withColumnRenamed("t", "dst"), ["g", "dst"], "left_semi"
    )
    return replaced.unionByName(inserted.select("g", "src", "dst")).distinct().withColumnRenamed("g", group)


def with_spelling_class(counts: DataFrame, within: Sequence[str], name: str, label: str = "spelling_class") -> DataFrame:
    """``counts`` with ``label``: equal for rows whose ``name`` texts are spellings of one name in the same ``within`` columns.

    Texts are linked when their plain forms are equal or one character apart, directly or through others. NULL
    is a class of its own in each group.
    """
    plain = counts.select(name).distinct().withColumn("__plain", _plain_forms(F.col(name))).withColumnRenamed(name, "__text")
    rows = counts.join(plain, F.col(name).eqNullSafe(F.col("__text")), "left").drop("__text")
    rows = rows.withColumn("__group", encoded_key(within))
    links = one_character_apart(rows.filter(F.col("__plain").isNotNull()), "__group", "__plain")

    def node(end):
        return F.to_json(F.array(F.col("__group"), F.col(end)))

    classes = connected_components(links.select(node("src").alias("src"), node("dst").alias("dst")))
    own = F.when(F.col("__plain").isNotNull(), F.to_json(F.array("__group", "__plain"))).otherwise(F.to_json(F.array("__group")))
    joined = rows.withColumn("__node", own).join(classes, F.col("__node") == classes["node"], "left")
    return joined.select(*counts.columns, F.coalesce("component", "__node").alias(label))
