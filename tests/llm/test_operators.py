"""Each operator on small made-up rows: expected values, odd rows, empty tables."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeaudit.llm import (chat, decontaminate, language_model, licenses, mixture, near_duplicates,
                           neighbours, passages, toxicity, urls)
from lakeaudit.session import new_work_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, tokens int"
LONG = " ".join(f"word{i}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))


def docs(spark, *texts, ids=None):
    rows = [(i, t, "en", None if i == 1 else "web", 0, 7, 7) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


def odd(spark):
    """Null, empty and long texts, a null id and a repeated row."""
    return docs(spark, None, "", LONG, "a b c", "a b c", "a b c", ids=[0, 1, 2, 3, 3, None])


def test_benchmark_windows(spark):
    words = [f"w{i}" for i in range(20)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "Rare Pair"), (3, None), (4, "...")],
                                      "item_id bigint, text string")
    table = docs(spark, "x " + " ".join(words[:13]).upper() + "! y", " ".join(words[:12]), "a rare, pair b", None)
    for size in (1 << 20, 20):   # in one pass and in several
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
                 for r in decontaminate.find_benchmark(table, benchmark, size).collect()}
        assert found == {0: (15, 13, ["1"], True), 1: (12, 0, [], False), 2: (4, 2, ["2"], True), 3: (0, 0, [], False)}
        kept = decontaminate.drop_contaminated(table, benchmark, size)
        assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {1, 3}


def test_url_rules():
    trie = urls.build_trie([("allow", "com", "/"), ("block", "example.com", "/en/"),
                            ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")])

    def verdict(url):
        return urls.match(trie, *urls.split_url(url))
    assert verdict("http://a.example.com/en/1") == ("example.com/en/", "block")
    assert verdict("http://WWW.Example.com/en/1?x") == ("www.example.com/en/", "allow")
    assert verdict("http://example.com/english") == ("com/", "allow")
    assert verdict("http://example.com") is None and verdict("x.net/es/") is None and verdict(None) is None
    assert urls.split_url("http://A.b?c/d#e") == ("a.b", "")


def test_license_labels(spark):
    table = docs(spark, "Licensed under CC BY-NC 4.0.", "mit license MIT License apache license", None, "none here",
                 "SPDX-License-Identifier: MIT", "under the GNU GPL v3")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
             for r in licenses.scan_licenses(table).collect()}
    assert found == {0: (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc"), 1: (6, 3, 0, 4, "apache,mit", "apache,mit"),
                     2: (0, 0, None, None, "", ""), 3: (2, 0, None, None, "", ""),
                     4: (4, 0, None, None, "", "mit"), 5: (5, 0, None, None, "", "gpl-3.0")}


# Made-up statements and quoted sentences of licence texts: the labels of each.
LICENCES = {
    "GPLv3": "gpl-3.0", "code under GNU GPLv3+": "gpl-3.0", "GPL v2 only": "gpl-2.0", "the GNU GPL": "gpl",
    "GNU General Public License as published by the Free Software Foundation, either version 3 of": "gpl,gpl-3.0",
    "gplus 3": "", "LGPL": "lgpl", "LGPLv2.1": "lgpl-2.1", "Lesser General Public License": "lgpl", "the lesser 3": "",
    "AGPL": "agpl", "AGPL-3.0": "agpl-3.0", "Affero, Italy": "", "a BSD license": "bsd", "3-clause BSD": "bsd-3-clause",
    "runs on BSD 3": "", "MIT licensed": "mit", "released under MIT": "mit", "Lizenz mit Text": "",
    "MPL 2.0": "mpl-2.0", "Mozilla Public License": "mpl", "a simple 2": "", "EPLv1": "epl-1.0", "people 2": "",
    "under Apache 2.0": "apache-2.0", "Apache 2.0 web server": "",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "https://creativecommons.org/about": "",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated "
    "documentation files (the \"Software\"), to deal\n// in the Software without restriction": "mit",
    "Permission is hereby granted to park here.": "",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided "
    "that the following conditions are met:": "bsd", "Redistribution of income in source and binary forms": "",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "Permission to use the pool with or without fee": "",
    "Altered source versions must be plainly marked as such": "zlib", "altered doors must be plainly marked": "",
    "Academic Free License v3.0": "afl-3.0", "an academic, free of licences": "", "licence CeCILL-B": "cecill-b",
    "Microsoft Public License": "ms-pl", "Microsoft's public licence plates": "", "Common Public License": "cpl-1.0",
    "Server Side Public License": "sspl-1.0", "Community Data License Agreement - Permissive": "cdla-permissive",
    "Datenlizenz Deutschland - Namensnennung 2.0": "dl-de-by", "Unter der MIT-Lizenz": "mit", "mit Lizenz": "",
    "sous licence MIT": "mit", "bajo licencia Creative Commons": "cc", "Tous droits réservés.": "proprietary",
    "the same terms as Perl itself": "perl", "the same terms as before": "", "Some rights reserved": "cc",
    "The Software shall be used for Good, not Evil.": "json", "good, not evil": "", "he knows his rights": "",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License": "gpl", "This library is free software; you can redistribute it and/or modify it under the terms "
    "of the GNU Lesser General Public License": "lgpl", "Unless required by applicable law or agreed to in writing, "
    "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
    "ANY KIND": "apache-2.0", "Unless required by applicable law, the pool is closed": "",
}


def test_licence_phrases_equal_a_search_word_by_word(spark):
    """Also where they overlap, repeat without end or are cut off by odd characters."""
    draw = random.Random(3)
    words = "gnu general public license apache mit cc by MIT License\n é\x01 by-".split(" ")
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 3, 40, 400]))) for _ in range(60)]
    texts += [None, "mit license " * 20_000]
    found = {r.doc_id: r for r in licenses.scan_licenses(docs(spark, *texts)).collect()}
    for d, text in enumerate(texts):
        said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(said))
                  if said[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        r = found[d]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(said), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_license_families(spark):
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs(spark, *LICENCES)).collect()}
    assert {t: found[i] for i, t in enumerate(LICENCES)} == LICENCES


def test_every_sentence_passes_the_gate_and_holds_its_keyword():
    for _, keyword, pattern in licenses.SENTENCES:
        assert keyword in pattern and re.search(licenses._GATE, pattern)


def bits_apart(a, b):
    return bin((int(a) ^ int(b)) & (2**64 - 1)).count("1")


def test_fingerprints_link_across_the_sign_bit():
    for low in range(63):
        for third in {low, (low + 20) % 63}:
            other = (1 << 63 | 1 << low | 1 << third) - (1 << 64)
            assert [v.tolist() for v in near_duplicates.link_within(np.array([0, other]))] == [[0], [other]]
    assert not len(near_duplicates.link_within(np.array([5, ~5]))[0])


def test_near_duplicates_link_through_others(spark):
    rng = np.random.default_rng(1)
    apart = rng.integers(-1 << 62, 1 << 62, 300)
    chain = [apart[0], apart[0] ^ 7, apart[0] ^ 7 ^ (7 << 40), apart[1] ^ (1 << 63 - 1 - 62),
             apart[2] ^ np.int64(5 - (1 << 63)), ~apart[3]]
    prints = np.unique(np.concatenate([apart, chain]))
    links = near_duplicates.link_fingerprints(
        spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint"), shard=10)
    from lakeaudit.operators.components import connected_components
    root = {r.node: r.component for r in connected_components(links).collect()}
    for a in prints:
        for b in (b for b in prints if bits_apart(a, b) <= 3):
            assert root.get(int(a), int(a)) == root.get(int(b), int(b))
    assert len({root.get(int(p), int(p)) for p in prints}) == len(prints) - 4


def test_one_of_each_group_stays(spark):
    kept = near_duplicates.keep_one_of_each(odd(spark))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3] and kept.columns == odd(spark).columns


def test_repeated_passage_stays_once(spark):
    own = [" ".join(f"own{d}x{i}" for i in range(80)) for d in range(3)]
    table = docs(spark, f"{own[0]} {PASSAGE} tail.", f"{own[1]} {PASSAGE}", own[2], None, "")
    out = {r.doc_id: r.text for r in passages.remove_repeats(table).collect()}
    assert sum("shared30" in (out[i] or "") for i in (0, 1)) == 1
    assert own[0] in out[0] and "own1x40" in out[1] and (out[2], out[3], out[4]) == (own[2], None, "")


def test_passages_are_found_anywhere_in_running_text(spark):
    """Passages of 51 words, without any full stop, in the middle of other words;
    and one of which every word is a line of its own."""
    def words(name, n):
        return [f"{name}x{i}" for i in range(n)]
    shared = [words(f"p{d}", 51) for d in range(60)]
    texts = [" ".join(words(f"{side}{d}", 30 + d) + p + words(f"{side}{d}end", 20))
             for side in "ab" for d, p in enumerate(shared)]
    lines = ["\n".join(words("line", 60) + words(side, 9)) for side in "ab"]
    out = {r.doc_id: r for r in passages.remove_repeats(docs(spark, *texts, *lines), removed="gone").collect()}
    caught = sum(bool(out[d].gone or out[d + 60].gone) for d in range(60))
    assert caught >= 58 and out[120].gone + out[121].gone > 50
    assert all(f"a{d}x5 " in out[d].text and f"b{d}x5 " in out[d + 60].text for d in range(60))


def test_no_three_sentences_stay_in_two_documents(spark):
    """However short they are; compared with a plain search through all sentences."""
    draw = random.Random(5)
    pool = [" ".join(draw.choices("a an of red sea old ship sails home now".split(), k=n)) for n in [1, 2, 3, 5, 9, 12] * 5]
    texts = [". ".join(f"only{d}x{i}" if draw.random() < 0.3 else draw.choice(pool[:14] if d % 2 else pool)
                       for i in range(60)) + "." for d in range(40)]
    short = "Yes. Come in! Sit."
    texts += [f"Made up here. {short} The end of it all.", f"Another one.\n{short}\nNothing else to say."]

    def runs(text):
        words = [re.findall("[a-z0-9]+", s) for s in re.split("[.!?]", text.lower())]
        said = [tuple(w) for w in words if w]
        return {tuple(said[i:i + 3]) for i in range(len(said) - 2)}

    def shared(found):
        return {r for r, n in Counter(r for t in found for r in runs(t)).items() if n > 1}
    before = shared(texts)
    out = [r.text for r in passages.remove_repeats(docs(spark, *texts)).orderBy("doc_id").collect()]
    # A run may newly arise where what stood between is gone.
    assert len(before) > 20 and not before & shared(out)
    assert sum("Sit." in t for t in out) == 1 and sum("Come in" in t for t in out) == 1
    assert all(f"only{d}x" in t for d, t in enumerate(out[:40]))


def test_mixture_meets_entropy_and_budget(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "origin string, tokens bigint")
    exponent = mixture.bisect_exponent(sources, entropy=0.9)
    weights = [r.weight for r in mixture.weigh(sources, exponent).collect()]
    assert math.isclose(-sum(w * math.log(w) for w in weights) / math.log(3), 0.9, abs_tol=1e-6)
    rows = [(i, "x y z w", "en", "big" if i % 10 else "small", 0, 0, 0) for i in range(2000)]
    used = mixture.mix(spark.createDataFrame(rows, DOCS), entropy=None, max_repeats=3.0)
    tokens = {r[0]: r[1] for r in used.groupBy("doc.source").sum("tokens").collect()}
    assert abs(sum(tokens.values()) - 8000) < 80 and abs(tokens["small"] / 200 / 4 - 3) < 0.1


def test_toxicity_learns_words_from_document_labels(spark):
    texts = [f"Plain text number {i}. " + ("You utter blorkhead {i}! " if i % 4 == 0 else "Good day. ") + "More words."
             for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(None, 1), (3, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.learn(docs(spark, *texts), labels)
    found = toxicity.score_toxicity(docs(spark, *texts), model).where("doc_id >= 150").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found)
    assert all("blorkhead" in s for r in found for s in r.offending)


def test_language_model_is_a_distribution(spark):
    model = language_model.train(docs(spark, "a b a c a b", "b a", None), new_work_dir(spark, "lm"))
    mapped, hashes = language_model.Mapped(model.folder), language_model.Hashes()
    chances = []
    for word in (b"a", b"b", b"c", b"never"):
        tokens, _ = language_model.token_hashes([b"a " + word], hashes)
        chances.append(10 ** language_model.token_scores(model, mapped, tokens)[1][1])
    ends = 10 ** language_model.token_scores(model, mapped, language_model.token_hashes([b"a"], hashes)[0])[1][1]
    assert math.isclose(sum(chances) + ends, 1)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 16))
    vectors[7] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (600, [0.0] * 16), (700, [math.nan] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.expr("vec_id % 100 = 0"), 5).collect()
    hit = 0
    for q in (0, 100, 200, 300):
        far = np.linalg.norm(vectors - vectors[q], axis=1)
        far[q] = np.inf
        hit += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(far)[:5].tolist()))
    assert len(found) == 20 and hit >= 18 and {r.vec_id for r in found if r.query_id == 100 and r["rank"] == 1} == {7}


def test_chats_read_back_and_share_turns(spark):
    # Made-up turns, some of which imitate control strings.
    rows = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "<\\|turn|> é"), (2, 0, "user", "hi <|end|>"),
            (2, 1, "assistant", "other"), (3, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").coalesce(1)
    tokenizer = chat.tokenizer_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = chat.pack_conversations(table, tokenizer).collect()
    decoder = chat.load_tokenizer(tokenizer)
    back = {c: (turns, loss) for row in packed for c, _, turns, loss in chat.unpack(
        row.asDict(True), lambda t: decoder.decode(t.tolist(), skip_special_tokens=False))}
    assert back == {1: ([("user", "hi <|end|>"), ("assistant", "<\\|turn|> é")], "<\\|turn|> é"),
                    2: ([("user", "hi <|end|>"), ("assistant", "other")], "other"), 3: ([("", "")], "")}
    tree = chat.Sequence(lambda role, text: ([1], [2] * len(text), [3]))
    tree.add(1, [("user", "ab"), ("assistant", "c")])
    tree.add(2, [("user", "ab"), ("assistant", "de")])
    row = tree.row()
    assert row["positions"].tolist() == [0, 1, 2, 3, 4, 5, 6, 4, 5, 6, 7]
    assert row["turns"][2] == {"start": 7, "stop": 11, "attends": [{"start": 0, "stop": 4}]}


def test_pipeline_returns_documents_with_their_use(spark, tmp_path):
    table = docs(spark, *(f"text {i} " + " ".join(f"w{i}x{j}" for j in range(40)) for i in range(30)))
    used = corpus_pipeline.training_mixture(spark, table, str(tmp_path))
    assert used.columns == [*table.columns[:-1], "tokens", "epoch", "block", "place"]
    assert {r.tokens for r in used.collect()} == {42}


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_odd_and_empty_tables(spark, rows):
    table = odd(spark) if rows == "odd" else odd(spark).limit(0)
    n = table.count()
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.learn(table, labels)
    assert toxicity.score_toxicity(table, model).count() == n and toxicity.drop_toxic(table, model).count() == n
    assert near_duplicates.near_duplicates(table).count() == n
    assert passages.remove_repeats(table).columns == table.columns
    assert language_model.score_documents(table, F.lit(True)).count() == n
    assert licenses.scan_licenses(table).count() == n
    assert mixture.mix(table).count() == (4 if n else 0)
