"""Tests for the text cleaner, with manually derived expected results."""

import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from stockpot.functions import text
from stockpot.models.cleaner import Cleaner
from stockpot.runtime.execution import create_local_df
from stockpot.sources.tables import read_repartitioned, read_table

TEXT_CASES = {
    None: "",
    "": "",
    " , ,": "",
    '["brown sugar", "milk", "vanilla"]': "brown milk sugar vanilla",
    "butter (softened), salt": "butter salt",
    "cheese (cheddar, swiss)": "cheddar cheese swiss",
    "aaa (bbb (ccc) ddd) eee": "aaa ddd eee",
    "egg(s)hell": "egghell",
    "ham (cut\nthin) rye": "ham rye",
    "1 cup flour, 2 cups milk": "cups flour milk",
    "100g sugar, 250 g rice": "100g 250 rice sugar",
    "sun-dried tomatoes": "sun- tomatoes",
    "salt to taste": "salt",
    "salt to  taste": "salt taste",
    "salt to\xa0taste": "salt taste",
    "salt/pepper": "saltpepper",
    "jalapeño": "jalapeo",
    "jalape\\u00f1o": "jalapeu00f1o",
    "confectioner's sugar": "confectioners sugar",
    "légume": "lgume",
    "olive\xa0oil": "oil olive",
    "sea\u200bsalt": "seasalt",
    "Salt, salt, SALT": "salt",
    "\u212aale": "kale",
    "c.u.p": "cup",
    "c(x)up": "",
    "½cup": "cup",
    "\U0001d49ccup": "cup",
    "🌶cup": "",
    "all, any": "all any",
    "half-and-half": "half-and-half",
    "---": "---",
    "fresh, chopped": "",
    "fresh_basil": "freshbasil",
    "ham and egg with rye": "egg ham rye",
}


def collect_cleaned_tokens(
    spark, values, value_type="string", cleaner=Cleaner(), column="tokens"
):
    df = create_local_df(spark, [(value,) for value in values], f"ner {value_type}")
    return [" ".join(row[column]) for row in cleaner.clean(df).collect()]


def test_cleans_and_tokenizes_text(spark):
    assert (
        dict(zip(TEXT_CASES, collect_cleaned_tokens(spark, TEXT_CASES))) == TEXT_CASES
    )


def test_array_elements_are_not_split_on_commas(spark):
    arrays = [
        ["cheese (cheddar, swiss)", None, " "],
        ["salt,pepper"],
        ["(ham", "rye)"],
        None,
    ]
    assert collect_cleaned_tokens(spark, arrays, "array<string>") == [
        "cheese",
        "saltpepper",
        "ham rye",
        "",
    ]
    assert collect_cleaned_tokens(spark, [[250, 12]], "array<int>") == ["250"]


def test_whitespace_matches_unicode_definition(spark):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    non_spaces = ["\x00", "\x1b", "\u180e", "\u200b", "\u2060", "\ufeff"]
    actual = collect_cleaned_tokens(
        spark, [f"ham{char}rye" for char in spaces + non_spaces]
    )
    assert actual == ["ham rye"] * len(spaces) + ["hamrye"] * len(non_spaces)
    padded = lit(f"{''.join(spaces)}a \n b{''.join(spaces)}")
    assert spark.range(1).select(text.trim_space(padded)).first()[0] == "a \n b"


def test_supports_custom_cleaning_rules(spark):
    custom_cleaner = Cleaner(
        rules=text.CleaningRules(("pinch", "approx."), ("of",), min_length=2)
    )
    assert collect_cleaned_tokens(
        spark, ["approx. pinch of salt, 10 g"], cleaner=custom_cleaner
    ) == ["10 salt"]
    minimal_cleaner = Cleaner(rules=text.CleaningRules((), (), min_length=1))
    assert collect_cleaned_tokens(spark, ["1 cup and"], cleaner=minimal_cleaner) == [
        "1 and cup"
    ]


def test_stop_words_are_case_insensitive_but_not_cleaned(spark):
    cleaner = Cleaner(frozenset({"ALL", "don't"}))
    assert collect_cleaned_tokens(
        spark, ["all, don't", "all"], cleaner=cleaner, column="terms"
    ) == ["dont", ""]


def test_default_stop_words_match_sample_data(spark, sample_dir):
    assert Cleaner.english() == Cleaner.from_table(
        read_table(spark, sample_dir, "stop_words")
    )


def test_cleaning_runs_once_in_jvm_with_column_pruning(spark, sample_dir):
    usable_df = (
        Cleaner.english()
        .usable(read_repartitioned(spark, sample_dir, "recipes"))
        .select("terms")
    )
    plan = usable_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan
    assert "ReadSchema: struct<ner:string>" in plan
    assert "PushedFilters: [IsNotNull(ner)]" in plan
