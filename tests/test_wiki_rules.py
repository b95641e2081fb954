"""Hand-traced cases for the title, alias, month, date and place rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifeline.functions import wiki


def _one(spark, values, fn, out_type="string"):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v")).cast(out_type)).collect()]


def test_clean_title(spark):
    got = _one(spark, ["Talk:Ada Lovelace", "User:Ada/sandbox", "User talk:Ada", "Draft:Ada", 'Joe "Red" Smith'],
               wiki.clean_title)
    assert got == ["Ada Lovelace", "Ada-sandbox", "User talk-Ada", "Draft-Ada", "Joe 'Red' Smith"]


def test_normalize_months(spark):
    got = _one(spark, ["March 14, 1879", "Sept 1900", "Marvel", "May 5", "march", "Dec 1 December"],
               wiki.normalize_months)
    assert got == ["3 14, 1879", "9t 1900", "3vel", "5 5", "march", "Dec 1 12"]


# Dates: the value after "=", and the date extraction gives (as unix day numbers via strings).
DATE_CASES = [
    ("{{birth date|df=yes|1879|3|14}}", "1879-03-14"),
    ("{{death date and age|1955|4|18|1879|3|14}}", "1955-04-18"),
    ("March 14, 1879", "1879-03-14"),
    ("[[14 March]] [[1879]]", "1879-03-14"),
    ("14 Mar 1879", "1879-03-14"),
    ("1879-03-14", "1879-03-14"),
    ("March, 1879", "1879-03-01"),
    ("March 1879", "1879-03-01"),
    ("c. 1450", "1450-01-01"),
    ("March 4 1879", "1879-04-03"),
    ("March 14 1879", None),
    ("14th March 1879", None),
    ("4th March 1879", "0003-04-01"),
    ("{{death date|14|8|19}}", "0019-08-14"),
    ("{{birth date|1879|3}}", None),
    ("1879 (aged 76)", None),
    ("30 February 1900", None),
    ("unknown", None),
    ("19th century", "1800-01-01"),
    ("early 5th-century", "0400-01-01"),
    ("1st century", "0000-01-01"),
    ("1st century BC", "0000-01-01"),
    ("5th century BC", "-0400-01-01"),
    ("100 BC", "-0100-01-01"),
    ("July 100 BC", "-0100-07-01"),
    ("15 March 44 BC", "-0044-03-15"),
    ("c. 300 BCE", "-0300-01-01"),
    ("99999999999th century", None),
    ("12345", None),
]


@pytest.mark.parametrize("raw,expected", DATE_CASES)
def test_parse_date(spark, raw, expected):
    df = spark.createDataFrame([(" = " + raw,)], "v string")
    got = wiki.with_parsed_date(df, "v", "d").select(F.date_format("d", "yyyy-MM-dd")).first()[0]
    assert got == expected


def test_clean_place(spark):
    cases = [
        ("[[Ulm]], [[German Empire]]", "Ulm, German Empire"),
        ("[[Princeton, New Jersey|Princeton]], U.S.", "Princeton, New Jersey Princeton, U.S."),
        ("[[Stratford-upon-Avon]], England", "Stratford"),
        ("[[L'Aquila]], Italy<ref>x</ref>", "LAquila, Italy"),
        ("[[Žilina]] (now Slovakia)", "Žilina"),
        ("{{nowrap|[[Paris]]}}", None),
        ("Kel-am-See", "Kel"),
    ]
    got = _one(spark, [" = " + c for c, _ in cases], wiki.clean_place)
    assert got == [e for _, e in cases]


def test_alias_names(spark):
    lines = [
        ("| name = Ada", ["Ada"]),
        ("| birth_name = Augusta Ada Byron", ["Ada", "Augusta Ada Byron"]),
        ("| nickname = '''Addie'''", ["Ada", "Addie"]),
        ("| name = Sam King Jr.", ["Ada", "Sam King Jr"]),
        ("| name = King, Sam", ["Ada", "King"]),
        ("| native_name = Ľudovít Štúr", ["Ada", "Ľudovít Štúr"]),
        ("| name = -", ["Ada", "-"]),
        ("| name = [[Sam]]", ["Ada"]),
        ("| other_names = Sam", ["Ada"]),
        ("| Name = Sam", ["Ada"]),
        ("| name2 = Sam", ["Ada"]),
    ]
    df = spark.createDataFrame([(t,) for t, _ in lines], "text string")
    got = [r[0] for r in df.select(wiki.alias_names(F.col("text"), F.lit("Ada"))).collect()]
    assert got == [e for _, e in lines]
    multi = spark.createDataFrame([("{{Infobox person\n| name = Bo\n| birth_name = Bo Ek\n| name = Bo\n}}",)], "text string")
    assert multi.select(wiki.alias_names(F.col("text"), F.lit("Bo"))).first()[0] == ["Bo", "Bo Ek"]


def test_infobox_filter(spark):
    from lifeline.operators.extract import admits
    entries = ["person", "_person", "scientist", "writer", "am", "", "u.s. official", "painter "]
    texts = [
        ("{{Infobox scientist", True), ("{{ INFOBOX  Person", True), ("{{Infobox_person", True),
        ("{{Infobox amusement park", True), ("{{Infobox settlement", False), (None, False),
        ("{{Infobox usXs official", False), ("{{Infobox u.s. official", True), ("{{Infobox painter", False),
        ("{{Infobox painter x", True),
    ]
    df = spark.createDataFrame(texts, "t string, e boolean")
    got = [r[0] for r in df.select(admits(F.col("t"), entries)).collect()]
    assert got == [e for _, e in texts]
