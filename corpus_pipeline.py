"""Prepares a text corpus for training: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm.decontamination import drop_leaks
from tradelake.llm.language import keep_known_languages
from tradelake.llm.line_dedup import remove_boilerplate
from tradelake.llm.near_dedup import keep_one_of_each
from tradelake.llm.storage import read_table, staged
from tradelake.llm.subwords import encode_corpus

STAGES = [
    ("known languages", keep_known_languages),
    ("recurring lines", remove_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("subword ids", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
