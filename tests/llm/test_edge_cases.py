"""Searches without queries, licence texts that are easily mislabelled, and chats that
share more than their first turns.  All rows are made up."""

import os
import random

from pyspark.sql import functions as F

from lakeaudit.llm import chat, licenses, neighbours


def test_no_queries_and_odd_widths(spark):
    rng = random.Random(3)
    rows = [(i, [rng.random() for _ in range(4)]) for i in range(1, 40)] + [(100, [1.0]), (101, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert neighbours.nearest_neighbours(table, F.lit(False)).count() == 0
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    found = neighbours.nearest_neighbours(table, F.expr("vec_id in (1, 100)"), 3).collect()
    assert {r.query_id for r in found} == {1} and len(found) == 3 and all(r.vec_id < 100 for r in found)


def test_licences_that_look_like_others(spark):
    texts = {"GNU Library General Public License version 2": "lgpl-2.0", "All rights reserved.": "proprietary",
             "Copyright (c) 2001, all rights reserved. A 3-clause BSD license.": "bsd-3-clause"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert {t: found[i] for i, t in enumerate(texts)} == texts


def test_turns_shared_beyond_the_first_are_stored_once(spark):
    rows = []
    for c in range(400):
        said = ["start"] * 5 + [f"topic {c * 7 % 20} " * 50, "fine"]
        rows += [(c, t, "assistant" if t % 2 else "user", text) for t, text in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    tokenizer = chat.tokenizer_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = chat.pack_conversations(table.repartition(3), tokenizer, max_tokens=600).collect()
    decode = chat.load_tokenizer(tokenizer).decode
    said = sum(decode(r.tokens, skip_special_tokens=False).count("topic") for r in packed)
    # 20 topics of 50 words; a sequence boundary can repeat one of them.
    assert said <= 50 * (20 + len(packed))
