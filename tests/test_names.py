"""Name cleaning and identity keys against plain-Python statements of the same rules."""

import unicodedata

import regex
from pyspark.sql import functions as F

from peerscore.functions.names import clean_name, match_key


def _clean(name):
    titled = regex.sub(r"\p{L}+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), name)
    return titled.replace(".", "")


def _key(name):
    s = "".join(c for c in unicodedata.normalize("NFKD", name.replace(".", "")) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


def test_logged_examples(spark):
    names = ["McTelvin Agim", "D.J. Alexander", "J.J. Arcega-Whiteside", "Calvin Austin III", "José O'Neil", None]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(clean_name("n")).collect()]
    assert got == ["Mctelvin Agim", "DJ Alexander", "JJ Arcega-Whiteside", "Calvin Austin Iii", "José O'Neil", None]


def test_whole_players_table(spark, sf01):
    from peerscore.sources.tables import read_table

    players = read_table(spark, sf01, "players").where(F.col("display_name").isNotNull())
    rows = players.select("display_name", clean_name("display_name").alias("c"), match_key("display_name").alias("k")).collect()
    assert rows
    for r in rows:
        assert r["c"] == _clean(r["display_name"])
        assert r["k"] == _key(r["display_name"])
