"""Companies that two lists name alike.

Names are prepared first: accents, case and spacing don't matter, nor does a legal form at the
end.  Two names match when at most a tenth of the longer one's characters must be edited.  An
edit changes at most three of a name's three-letter pieces, so two names that match share one of
their rarest pieces.  Only pairs that do are compared by edit distance, and no match is missed.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbars.sources.sinks import materialize

LEGAL_FORMS = ("ag", "se", "sa", "nv", "plc", "oyj", "inc.", "k.k.")
PIECE = 3


def prepare_name(name: str | None, legal_forms: Sequence[str] = LEGAL_FORMS) -> str:
    """A name without accents, in lower case, its words joined by single spaces, without a final legal form."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c))
    words = plain.lower().split()
    return " ".join(words[:-1] if words and words[-1] in legal_forms else words)


def _pieces(name: str) -> list[str]:
    """All pieces of a name with two blanks around it; the n-th repeat of a piece is one of its own."""
    seen, padded = Counter(), f"  {name}  "
    pieces = []
    for i in range(len(padded) - PIECE + 1):
        piece = padded[i:i + PIECE]
        seen[piece] += 1
        pieces.append(f"{piece}{seen[piece]}")
    return pieces


def _prepared(name: str, legal_forms: Sequence[str]) -> Column:
    @F.pandas_udf("prepared string, pieces array<string>")
    def prepared(names: pd.Series) -> pd.DataFrame:
        plain = [prepare_name(n, legal_forms) for n in names]
        return pd.DataFrame({"prepared": plain, "pieces": [_pieces(p) for p in plain]})

    return prepared(name)


def name_matches(stocks: DataFrame, companies: DataFrame, legal_forms: Sequence[str] = LEGAL_FORMS) -> DataFrame:
    """Pairs of ``stocks`` and ``companies`` (both ``ticker``, ``name``) of other tickers whose names are alike.

    Returns ticker, sector_ticker, name, sector_name, edits and has_sector (whether ``companies`` has the
    stock's own ticker).  Tickers are unique in each list.  Empty names match nothing.
    """
    both = stocks.select(F.lit(True).alias("is_stock"), "ticker", "name").union(companies.select(F.lit(False), "ticker", "name"))
    named = materialize(both.select("*", _prepared("name", legal_forms).alias("p")).select("is_stock", "ticker", "name", "p.*")
                        .filter("prepared != ''"))
    pieces = named.select("is_stock", "ticker", F.length("prepared").alias("length"), F.explode("pieces").alias("piece"))
    rarest = Window.partitionBy("is_stock", "ticker").orderBy("n", "piece")
    # A match is at most a ninth longer, so at most length / 9 edits lie between the two.
    telling = (pieces.join(pieces.groupBy("piece").agg(F.count("*").alias("n")), "piece")
               .withColumn("place", F.row_number().over(rarest)).filter(F.col("place") <= PIECE * F.floor(F.col("length") / 9) + 1))
    pairs = (telling.filter("is_stock").select("ticker", "piece")
             .join(telling.filter("NOT is_stock").select(F.col("ticker").alias("sector_ticker"), "piece"), "piece")
             .filter("ticker != sector_ticker").select("ticker", "sector_ticker").distinct())
    ours = named.filter("is_stock").select("ticker", "name", F.col("prepared").alias("one"))
    theirs = named.filter("NOT is_stock").select(F.col("ticker").alias("sector_ticker"), F.col("name").alias("sector_name"),
                                                 F.col("prepared").alias("other"))
    alike = (pairs.join(ours, "ticker").join(theirs, "sector_ticker").withColumn("edits", F.levenshtein("one", "other").cast("bigint"))
             .filter(F.col("edits") * 10 <= F.greatest(F.length("one"), F.length("other"))))
    listed = companies.select("ticker", F.lit(True).alias("listed")).distinct()
    return alike.join(listed, "ticker", "left").select(
        "ticker", "sector_ticker", "name", "sector_name", "edits", F.coalesce("listed", F.lit(False)).alias("has_sector"))
