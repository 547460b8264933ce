"""Text models, scans and tokens: brute force, round trips and held-out accuracy."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest

from starvote.llm import (bpe, language_id, licences, mixing, near_dedup, ngrams, pii, quality, quality_rules,
                          secrets)

ODD = [None, "", " ", "x" * 300_000, " " * 3000, "　a\x1c!\x1c  b \n\n c ", "été " * 40]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, n_words int")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.mark.parametrize("chunk_bytes", [bpe.CHUNK_BYTES, 2000])
def test_tokens_equal_those_of_whole_texts_and_decode_to_them(spark, sf0001, vocabulary, monkeypatch, chunk_bytes):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    monkeypatch.setattr(bpe, "CHUNK_BYTES", chunk_bytes)
    encoded = bpe.encode_texts(documents(spark, texts), vocabulary, decode=True)
    rows = bpe.decode_tokens(encoded.withColumnRenamed("decoded", "at_once"), vocabulary).collect()
    assert all(row.at_once == row.decoded for row in rows)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.decoded == text.encode()
        assert np.frombuffer(row.tokens, "<u4").tolist() == vocabulary.encode(text)


def test_lists_of_buckets_are_spread_over_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        words = spark.range(640).selectExpr("id div 16 as chunk", "cast(id % 16 - 1 as int) as bucket")
        tasks = collections.defaultdict(set)
        for row in bpe.deal_words(words).selectExpr("bucket", "spark_partition_id() as task").collect():
            tasks[row.bucket].add(row.task)
    finally:
        spark.conf.set(setting, before)
    assert len(tasks.pop(-1)) > 4
    assert len(tasks) == 15 and all(len(places) == 1 for places in tasks.values())


def test_disguised_data_is_found_at_its_source():
    # Addresses and numbers made up for the test.
    cases = {"write jo.doe [at] host (dot) com now": ("email", "jo.doe [at] host (dot) com"),
             "jo at host dot com": ("email", "jo at host dot com"),
             "jo.doe [at] host.com": ("email", "jo.doe [at] host.com"),
             "ask jo (AT) host.org": ("email", "jo (AT) host.org"),
             "usеr@еxample.com": ("email", "usеr@еxample.com"),
             "ring plus one five five five one two three four five six": (
                 "phone", "plus one five five five one two three four five six"),
             "plus one five five five one two three four five six": (
                 "phone", "plus one five five five one two three four five six"),
             "ring +40 721 one two three four five six now": ("phone", "+40 721 one two three four five six"),
             "ring plus 40 seven two one 123 four five six": ("phone", "plus 40 seven two one 123 four five six"),
             "host one nine two dot one six eight dot zero dot one is up": (
                 "ip", "one nine two dot one six eight dot zero dot one"),
             "host 10.zero.0.one": ("ip", "10.zero.0.one"),
             "ring +40 721 555 010 one day": ("phone", "+40 721 555 010"),
             "card ４111 1111 1111 1111 one of two": ("card", "４111 1111 1111 1111"),
             "１２.1.1.1": ("ip", "１２.1.1.1")}
    for text, want in cases.items():
        assert [(kind, text[a:b]) for kind, a, b in pii.all_data(text)] == [want]
    for clean in ("meet at the dot", "one two three", "we look at it. Dot com boom"):
        assert pii.all_data(clean) == []


def test_plain_data_equals_the_plain_patterns():
    rng = random.Random(1)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def passes(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in found.split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and pii._luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15)
    for _ in range(3000):
        text = "".join(rng.choice("aab@@..__-  +()1234567890") for _ in range(rng.randrange(60)))
        want = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if passes(kind, m[0])]
        assert pii.plain_data(text) == want


def test_secrets_are_judged_by_every_name_they_have():
    # Credentials made up for the test.
    cases = {'x = "abcd1234xyz"\nDB_PASS = x': ["abcd1234xyz"], "pwd: hunter2hunter2": ["hunter2hunter2"],
             'clientSecret => "aa11bb22cc"': ["aa11bb22cc"], 'title = "abcd1234xyz"': [], "key: the same": [],
             'password = "abc12345"': ['password = "abc12345'],
             'token := "ghp_16C7e42F292c"': ["ghp_16C7e42F292c"], "'token' => 'ghp_16C7e42F292c'": ["ghp_16C7e42F292c"],
             'x = "ghp_16C7e42F292c"\nGITHUB_TOKEN = x': ["ghp_16C7e42F292c"],
             'encryption_key = "aa11bb22cc"\nsigningKey: "dd33ee44ff"': ["aa11bb22cc", "dd33ee44ff"],
             "pwd = settings.db_pwd": [], "auth_key = request.headers": [], 'secret_key = os.environ["KEY_1"]': [],
             "pwd = db_password_1": [], "db_pwd = `hunter2hunter2`": ["hunter2hunter2"],
             'db_pwd = """hunter2hunter2"""': ["hunter2hunter2"], "pwd == 'hunter2hunter2'": [],
             'db_pwd = "hunter" + "2hunter2"': ['hunter" + "2hunter2'],
             'db_pwd = ("hunter"\n  "2hunter2")': ['hunter"\n  "2hunter2'],
             'client_secret = X\nX = "hunter2hunter2"': ["hunter2hunter2"],
             'token := os.Getenv("GITHUB")': [], "pwd: hunter2hunter2 user=bob": ["hunter2hunter2"]}
    cases |= {f'{declared} = "hunter2hunter2"': ["hunter2hunter2"] for declared in (
        "db_pwd: str", "const dbPwd: string", "db_pwd: Optional[str]", "db_pwd: str | None", "var dbPwd string",
        "static DB_PWD: &'static str", "db_pwd: pydantic.SecretStr", "let dbPwd: String?")}
    for text, want in cases.items():
        assert [text[a:b] for _, a, b in secrets.all_secrets(text)] == want


def test_plain_secrets_equal_the_plain_patterns():
    rng = random.Random(6)
    patterns = {"assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", "access": "AKIA([A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 8, "access": 12, "hex": 32}
    parts = ["passwd", "ToKen", "api_key", "APIKEY", " ", "=", ":", '"', "'", "AKIA", "AKIAAKIA", "AB12CD34", "0123456789abcdef",
             "ab", "x", "+/", "K", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        want = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if len(m[1]) >= least[kind]]
        assert secrets.plain_secrets(text) == sorted(want, key=lambda s: (s[1], list(patterns).index(s[0])))


@pytest.mark.parametrize("scan, line", [
    (pii.all_data, "jo.doe at host dot com, +40 seven two one five five five one two three now. "),
    (secrets.all_secrets, 'db_pwd = "hunter2hunter2" # and password = "aaaaaaaa1"\n')])
def test_scans_take_time_in_proportion_to_the_text(scan, line):
    def seconds(times):
        start = time.process_time()
        assert len(scan(line * times)) == 2 * times
        return time.process_time() - start
    seconds(100)
    assert seconds(16000) < 16 * seconds(2000) + 0.5  # eight times the text


def test_scans_take_odd_rows(spark):
    docs = documents(spark, ODD)
    for scan in (pii.personal_data, secrets.secret_spans):
        assert sorted((r.doc_id, r.spans) for r in scan(docs).collect()) == [(i, []) for i in range(len(ODD))]
    assert all(r.licences == [] for r in licences.licence_notices(docs).collect())


def test_licence_notices_are_found_anywhere(spark):
    rng = random.Random(3)
    notices = [(name, text) for name, texts in licences.NOTICES.items() for text in texts]
    texts = []
    for _, text in notices:
        words = [f"w{rng.randrange(99)}" for _ in range(rng.randrange(200))]
        texts.append(" ".join([*words, text.upper() + ".", *words]))
    found = {r.doc_id: r.licences for r in licences.licence_notices(documents(spark, texts)).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(notices)}


def test_usual_licence_headers_are_found():
    gnu = ("This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} Public "
           "License as published by\n# the Free Software Foundation{} either version {} of the License, or\n"
           "# (at your option) any later version.")
    cases = {gnu.format("program", ":", "General", ",", "3"): ["GPL-3.0"],
             gnu.format("program", ";", "General", ";", "2"): ["GPL-2.0"],
             gnu.format("program", ":", "Affero General", ",", "3"): ["AGPL-3.0"],
             gnu.format("library", ";", "Lesser General", ";", "2.1"): ["LGPL-2.1"],
             gnu.format("library", ";", "Lesser General", ";", "2"): ["LGPL-2.0"],
             gnu.format("library", ";", "Library General", ";", "2"): ["LGPL-2.0"],
             gnu.format("library", ":", "Lesser General", ",", "3"): ["LGPL-3.0"],
             "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991": ["GPL-2.0"],
             "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007": ["LGPL-3.0"],
             "Mozilla Public License Version 2.0\n=====\n\n1. Definitions\n-----\n\n1.1. \"Contributor\"": ["MPL-2.0"],
             "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby "
             "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
             "This is free and unencumbered software released into the public domain.": ["Unlicense"],
             "are made available under the terms of the Eclipse Public License v1.0\nwhich accompanies": ["EPL-1.0"],
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [
                 "CC-BY-SA-4.0"]}
    found = licences.NoticeIndex(licences.NOTICES).search([text.encode() for text in cases])
    assert dict(zip(cases, found)) == cases


def test_short_licence_names_are_found():
    cases = {"// SPDX-License-Identifier: MIT": ["MIT"],
             "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Bison-exception-2.2) OR Apache-2.0 */": [
                 "Apache-2.0", "GPL-2.0"],
             "Distributed under the MIT license.": ["MIT"], "BSD 3-Clause License": ["BSD"],
             "is licensed under the GPL v3.": ["GPL-3.0"], "licensed under the LGPL v2.1, see": ["LGPL-2.1"],
             "the MIT campus and a GPL v3 joke": []}
    assert licences.NoticeIndex(licences.NOTICES).search([text.encode() for text in cases]) == list(cases.values())


def test_licence_bands_agree_with_comparing_every_place():
    rng = random.Random(9)
    notice = [f"n{k}" for k in range(40)]
    index = licences.NoticeIndex({"Made-Up": [" ".join(notice)]})
    shingles = {tuple(notice[k:k + 5]) for k in range(36)}
    texts, want = [], []
    for _ in range(600):
        kept = list(notice)
        for _ in range(rng.randrange(4)):
            kept[rng.randrange(40)] = "other"
        words = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(150))]
        words[(at := rng.randrange(len(words) + 1)):at] = kept
        held = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} & shingles
        texts.append(" ".join(words).encode())
        want.append(["Made-Up"] if len(held) >= 0.8 * 36 else [])
    assert index.search(texts) == want and 100 < sum(map(len, want)) < 500


def test_neighbouring_licence_versions_are_told_apart():
    index = licences.NoticeIndex({
        "GPL-3.0": ["licensed under the GNU General Public License, version 3"],
        "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3"]})
    cases = {"licensed under the GNU General Public License, version 2": [],
             "licensed under the GNU Lesser General Public License, version 2.1": [],
             "It is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
             "released under the GNU General Public License, version 3": ["GPL-3.0"],
             "licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"]}
    assert index.search([text.encode() for text in cases]) == list(cases.values())


def test_counts_of_the_quality_rules(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.quality_rules(docs).collect():
        words = re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_trigram_model_is_a_distribution():
    codes, _ = ngrams.ngrams([b"the cat sat on the mat, the dog did not."] * 3)
    model = ngrams.TrigramModel.fit(*np.unique(codes, return_counts=True))
    for context in (int(codes[5]) // ngrams.SIGNS, 4000):
        after = model.log_probabilities(context * ngrams.SIGNS + np.arange(ngrams.SIGNS))
        assert np.exp(after).sum() == pytest.approx(1, abs=1e-6)


def test_run_model_is_a_distribution_over_seen_signs(spark):
    texts = [b"the cat sat on the mat, the dog did not. " * 3, b"a cat and a dog"]
    rows = [(chunk, int(code), int(n)) for chunk, text in enumerate(texts)
            for code, n in zip(*np.unique(ngrams.ngrams([text], quality_rules.ORDER)[0], return_counts=True))]
    judged, _ = quality_rules.judge_runs(spark.createDataFrame(rows, "chunk bigint, code int, n bigint"))
    judged = judged.collect()
    assert sorted((r.chunk, r.code) for r in judged) == sorted(row[:2] for row in rows)
    by_context = collections.defaultdict(dict)
    for r in judged:
        assert by_context[r.code // ngrams.SIGNS].setdefault(r.code, (r.own, r.back)) == (r.own, r.back)
    for runs in by_context.values():
        assert 0 < max(back for _, back in runs.values()) <= 1 and sum(own for own, _ in runs.values()) <= 1


def test_noise_leaves_the_perplexity_band(spark, sf001):
    found = quality_rules.quality_rules(spark.read.parquet(f"{sf001}/documents.parquet")).toPandas()
    rows = found.merge(spark.read.parquet(f"{sf001}/labels.parquet").toPandas(), on="doc_id")
    judged = rows[~rows.base_failed]
    assert judged[judged.quality == 1].kept.mean() > 0.99
    assert judged[judged.quality == 0].kept.mean() < 0.8


def test_quality_on_held_out_labels(spark, sf001):
    scores = quality.document_quality(spark, sf001).toPandas()
    rows = scores.merge(spark.read.parquet(f"{sf001}/labels.parquet").toPandas(), on="doc_id")
    held_out = rows[rows.held_out]
    assert len(held_out) > 20 and (held_out.predicted == held_out.quality).mean() > 0.9
    assert scores.score.between(0, 1).all()


def test_quality_is_fitted_to_all_pairs_of_a_good_and_a_bad_document():
    rng = np.random.default_rng(4)
    good = rng.random(120) < 0.6
    features = rng.normal(size=(120, 2)) * (1, 30) + np.outer(good, (1, 20)) + 5
    model = quality.fit_preferences(lambda part: part(features[:50], good[:50]) + part(features[50:], good[50:]), 2)
    x = (features - features.mean(0)) / features.std(0)
    ahead = (x[good][:, None] - x[~good]).reshape(-1, 2)
    slope = -(ahead / (1 + np.exp(ahead @ model.weights))[:, None]).mean(0) + 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3
    assert (model.score(features) > quality.CUT + 1e-9).sum() == good.sum()


def test_quality_learns_from_every_label(spark):
    # 21,000 labelled documents, of which the only bad ones are two.
    docs = spark.range(21_000).selectExpr("id as doc_id", "if(id in (7, 20011), '#### $$$$ 1234', 'Plain words, read with ease.') as text")
    labels = docs.selectExpr("doc_id", "if(doc_id in (7, 20011), 0, 1) as quality")
    model = quality.learn_quality(docs, labels)
    bad = quality.text_features([b"#### $$$$ 1234"])[0]
    plain = quality.text_features([b"Plain words, read with ease."])[0]
    assert np.allclose(model.centre, plain + 2 / 21_000 * (bad - plain), atol=1e-9)


def test_quality_without_bad_labels_is_neutral(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.learn_quality(docs, known)
        assert {r.score for r in quality.quality_scores(docs, model).collect()} == {quality.CUT} or {
            r.score for r in quality.quality_scores(docs, model).collect()} == {0.5}
        assert quality.keep_good(docs, model).count() == len(ODD)


def test_page_languages_join_all_evidence(spark, sf001):
    models = language_id.learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    spanish = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'es' and n_chars > 500").first().text
    pages = [(i, "http://casa.example.es/x", f'<html lang="en"><p>{spanish}') for i in range(20)]
    pages += [(20, "http://casa.example.es/y", "<html><p>"), (21, None, None), (22, "no address", '<html lang="de">')]
    found = {r.page_id: r for r in language_id.page_languages(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), models).collect()}
    assert len(found) == len(pages)
    assert {found[i].lang for i in range(21)} == {"es"}  # the page without text goes by its host
    assert found[22].declared == "de" and found[21].lang in models


def test_empty_tables(spark, vocabulary):
    docs = documents(spark, [])
    assert bpe.encode_texts(docs, vocabulary).count() == 0
    assert quality_rules.quality_rules(docs).count() == 0
    assert pii.personal_data(docs).count() == secrets.secret_spans(docs).count() == 0
    assert licences.licence_notices(docs).count() == 0
    pages = spark.createDataFrame([(1, "http://a.de/", "<p>hallo")], "page_id bigint, url string, html string")
    unknown = language_id.page_languages(pages, language_id.learn_languages(docs)).collect()
    assert [(r.page_id, r.lang, r.host) for r in unknown] == [(1, None, "a.de")]


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 9, "s", 1, True, 2, 3) for i in range(9)],
                                 "doc_id bigint, text string, source string, _id int, good boolean, times int, id int")
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(9)], "doc_id bigint, quality int, _id int")
    model = quality.learn_quality(docs, labels)
    for kept in (quality.keep_good(docs, model), mixing.mix_sources(docs), near_dedup.drop_near_copies(docs)):
        assert kept.columns == docs.columns and kept.count() <= 9 * 3


def test_chunks_of_empty_and_short_texts_close(monkeypatch):
    import pyarrow as pa

    class Task:
        @staticmethod
        def get():
            return Task

        @staticmethod
        def partitionId():
            return 0

    monkeypatch.setattr(bpe, "TaskContext", Task)
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 10_000)
    batch = pa.record_batch({"id": range(3000), "text": ["", None, "a b"] * 1000})
    chunks = list(bpe._chunks(iter([batch])))
    assert len(chunks) > 15 and sum(len(chunk.ids) for chunk in chunks) == 3000
    assert max(len(chunk.ids) for chunk in chunks) * bpe.ROW_BYTES <= 10_000 + bpe.ROW_BYTES
