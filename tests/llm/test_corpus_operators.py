"""Corpus operators against plain Python on small made-up rows, odd rows included."""

from __future__ import annotations

import base64
import gzip
import itertools
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F

from driftsync.llm import chat_format, metric_tree, near_duplicates, packing, personal_data, piecewise_hash, pieces, repeated_lines, secret_scan, toxicity
from driftsync.session import work_root
from driftsync.sources.tables import read_plain
from tests.conftest import data_dir

SHAPE = "doc_id long, text string, source string, id string, removed int"
WORDS = [f"w{k}" for k in range(400)]
# Made-up texts: null, empty, blank, very long, repeated, and ones that share an id or have none.
ODD = [(90, None), (91, ""), (92, " \n "), (93, "x" * 300_000), (94, "ab " * 50_000), (95, "same text"), (95, "same text"), (None, "no id"), (None, None)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "src", "clash", 7) for i, t in rows], SHAPE)


def copies(seed: int, n: int) -> list[tuple[int, str]]:
    """Texts of which many are lightly edited copies of others."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        words = rng.choice(rows)[1].split() if rows and rng.random() < 0.7 else rng.choices(WORDS, k=rng.choice([1, 2, 30, 60, 61]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((k, " ".join(words)))
    return rows


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = copies(size, 90)
    sets = {}
    for k, text in rows:
        w = text.lower().split()
        sets[k] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))}
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(table(spark, rows + ODD), size=size, similarity=percent / 100).collect()
    assert len(found) == len(rows) + len(ODD)
    assert {r.id: (r.n_shingles, r.component) for r in found if r.id in sets} == {k: (len(sets[k]), group[k]) for k in sets}
    assert {(r.n_shingles, r.component) for r in found if r.id in (90, 91, 92)} == {(0, 90), (0, 91), (0, 92)}


def test_pairs_are_compared_by_their_texts_alone(spark):
    same, near, other = " ".join(WORDS[:60]), " ".join(WORDS[1:60]), " ".join(WORDS[60:99])
    rows = [(1, same), (2, near), (2, near), (3, other), (4, None), (4, other), (5, None), (5, same), (6, same)]
    texts = spark.createDataFrame(rows, "node long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4), (4, 5)], "a long, b long")
    found = near_duplicates._verified(pairs, texts, 3, 90)
    assert {tuple(r) for r in found.collect()} == {(1, 2), (3, 4), (4, 5)}  # 4 and 5 share a null text
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "shingles" not in plan


def test_every_operator_takes_empty_tables_and_odd_rows(spark):
    odd = table(spark, ODD)
    for docs, n in ((odd.limit(0), 0), (odd, len(ODD))):
        assert near_duplicates.near_duplicate_groups(docs).count() == n
        assert repeated_lines.remove_repeated_lines(docs).count() == n
        assert repeated_lines.cut_repeated_lines(docs).columns == docs.columns
        assert packing.pack_documents(docs).where("piece = 0").count() == n
        assert toxicity.score_toxicity(docs, None).where("score = 0").count() == n
        assert secret_scan.find_secrets(docs).where("size(plain) + size(hidden) = 0").count() == n
        assert personal_data.find_personal_data(docs).count() == n
        assert personal_data.mask_personal_data(docs).exceptAll(docs).count() == 0


def test_later_copies_of_a_line_go_and_their_places_stay_known(spark):
    line = "One long line that is  repeated word for word in many other texts"
    rows = [(1, f"a\n{line}\nb"), (2, f"é\n{line.upper()}"), (3, f"{line}\n{line}\nshort line"), (4, "short line")]
    found = {r.id: (r.text, [tuple(s) for s in r.removed]) for r in repeated_lines.remove_repeated_lines(table(spark, rows)).collect()}
    n = len(line)
    assert found == {1: (rows[0][1], []), 2: ("é", [(2, 2 + n)]), 3: ("short line", [(0, n), (n + 1, 2 * n + 1)]), 4: ("short line", [])}


def test_short_repeated_lines_go_but_fragments_stay(spark):
    line = "Released under the MIT license."
    rows = [(1, f"one text\n{line}\nThe end"), (2, f"another text\n{line}\nThe end")]
    found = {r.id: r.text for r in repeated_lines.remove_repeated_lines(table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "another text\nThe end"}


def test_long_passages_go_wherever_they_start(spark):
    rng = random.Random(8)
    passage, short, own = (" ".join(f"{c}{rng.randrange(10**6)}" for _ in range(n)) for c, n in (("p", 50), ("s", 49), ("o", 60)))
    head, *tail = passage.split(" ", 20)
    broken = "\n".join([" ".join([head, *tail[:-1]]), tail[-1]])
    rows = [(1, f"é one {passage} two {short} x"), (2, f"three {passage} four"), (3, f"five {short} six"), (4, f"seven {broken} eight"), (5, f"{own} {own} end")]
    found = {r.id: (r.text, [tuple(s) for s in r.removed]) for r in repeated_lines.remove_repeated_lines(table(spark, rows)).collect()}
    n, m = len(passage), len(own)
    assert found == {
        1: (rows[0][1], []),
        2: ("three four", [(6, 6 + n)]),
        3: (rows[2][1], []),
        4: ("seven \neight", [(6, 6 + n)]),
        5: (f"{own} end", [(m + 1, 2 * m + 1)]),
    }


def test_repeats_equal_those_of_every_line_and_passage(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices(WORDS, k=rng.choice([2, 9, 30, 70, 120]))) for _ in range(12)]
    texts = ["\n".join(rng.choice([x, x, x.upper(), f"{x} {k}", " ".join(x.split()[:60])]) for x in rng.choices([*pool, ""], k=rng.randrange(1, 7))) for k in range(60)]
    rows = [*enumerate(texts, 1), (7, texts[6]), (None, texts[3]), (None, texts[3]), (70, ""), (71, None)]
    places, lines, runs = {(i or 0, t): {} for i, t in rows if t}, {}, {}
    for (i, text), gone in sorted(places.items()):
        for line in re.finditer("[^\n]+", text):
            if len(line[0].split()) > 2 and lines.setdefault(" ".join(line[0].lower().split()), (i, line.start())) != (i, line.start()):
                gone |= dict.fromkeys(range(*line.span()))
    for (i, text), gone in sorted(places.items()):
        words, cut = [(w[0].lower(), w.start(), w.end()) for w in re.finditer(r"\S+", text)], {}
        for k in range(len(words) - 49):
            if any(start not in gone for _, start, _ in words[k : k + 50]):
                j, first = runs.setdefault(tuple(w for w, _, _ in words[k : k + 50]), (i, k))
                if j != i or first + 50 <= k:
                    cut |= dict.fromkeys(range(words[k][1], words[k + 49][2]))
        gone |= cut
    found = repeated_lines.remove_repeated_lines(table(spark, rows)).collect()
    assert len(found) == len(rows)
    docs = {(i or 0): text for i, text in rows}
    for r in found:
        removed = {k for start, stop in r.removed for k in range(start, stop)}
        assert removed == set(places.get((r.id or 0, docs[r.id or 0]), ())), r.id


def test_passages_of_lines_copied_whole_are_not_compared_again(spark):
    text = "\n".join(" ".join(WORDS[k : k + 30]) for k in range(0, 240, 30))
    earlier = {*os.listdir(work_root(spark))}
    docs = repeated_lines.remove_repeated_lines(table(spark, [(1, text), (2, f"\n{text}\n\n"), (3, text.upper())]))
    assert {r.id: r.text.strip() for r in docs.collect()} == {1: text, 2: "", 3: ""}
    (folder,) = {f for f in os.listdir(work_root(spark)) if f.startswith("repeated-lines-")} - earlier
    assert spark.read.parquet(f"{work_root(spark)}/{folder}/runs").count() == 0


def test_windows_hold_every_piece_once_without_conflicts(spark):
    rng = random.Random(3)
    rows = [(k, chr(97 + k % 7) * rng.randrange(1, 250), f"s{min(rng.randrange(6), 3)}", "", 0) for k in range(400)]
    placed = packing.pack_documents(spark.createDataFrame(rows, SHAPE), capacity=100).collect()
    sizes, windows = {r[0]: len(r[1]) for r in rows}, {}
    for p in placed:
        windows.setdefault(p.window, []).append(p)
    assert {k: sum(p.length for p in placed if p.id == k) for k in sizes} == sizes
    for held in windows.values():
        sources, texts = [rows[p.id][2] for p in held], [rows[p.id][1] for p in held]
        assert len(set(sources)) == len(sources) and len(set(texts)) == len(texts)
        held.sort(key=lambda p: p.at)
        assert all(a.at + a.length == b.at for a, b in itertools.pairwise(held)) and held[-1].at + held[-1].length <= 100


def test_toxic_documents_score_higher_on_held_out_labels(spark):
    docs, labels = read_plain(spark, data_dir("sf0.1"), "documents"), read_plain(spark, data_dir("sf0.1"), "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model).join(labels.where(held_out).withColumnRenamed("doc_id", "id"), "id").toPandas()
    ranks, toxic = scored["score"].rank(), scored["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.8 and scored["score"].between(0, 1).all()


def test_fingerprints_stay_alike_under_small_edits():
    rng = random.Random(5)
    text = " ".join(rng.choices(WORDS, k=3000))
    edited = piecewise_hash.piecewise_fingerprint(text[:5000] + "changed" + text[5000:])
    one, other = (piecewise_hash.piecewise_fingerprint(t).split(":") for t in (text, " ".join(rng.choices(WORDS, k=3000))))
    assert one[1][-8:] == edited.split(":")[1][-8:] and one[1][:8] == edited.split(":")[1][:8] and other[1] != one[1]
    assert piecewise_hash.piecewise_fingerprint(None) == "" and len(piecewise_hash.piecewise_fingerprint("a" * 3_000_000)) < 150


def test_likeness_of_fingerprints(spark):
    pairs = [("", ""), ("", "1:A:A"), ("8:ABCD:AB", "8:ABCD:AB"), ("8:ABCD:AB", "8:ABCE:XY"), ("8:ABCD:AB", "16:AB:Q"), ("8:AB:C", "64:AB:C")]
    found = spark.createDataFrame(pairs, "a string, b string").select(piecewise_hash.likeness("a", "b")).collect()
    assert [r[0] for r in found] == [1.0, 0.0, 1.0, 0.75, 1.0, 0.0]


def test_events_fold_into_final_messages_and_read_back(spark):
    # Made-up log: a streamed answer, one delivered twice, an edit, a regeneration, and texts with control strings.
    log = [
        (1, 0, 1, "message", "user", "hi <|end|> [INST] <\\|"), (1, 1, 1, "message", "assistant", "Hel"), (1, 1, 2, "delta", None, "lo"),
        (1, 1, 2, "delta", None, "lo"), (1, 2, 1, "message", "user", "no"), (1, 2, 2, "edit", None, "yes"), (1, 3, 1, "delta", "assistant", "x"),
        (1, 3, 2, "regenerate", None, "</s>"), (1, 3, 3, "delta", None, "|>"), (2, 0, 1, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conversation int, turn int, seq int, kind string, role string, text string").withColumn("message", F.lit(0))
    rendered = chat_format.format_conversations(events)
    read = {r.conversation: r for r in chat_format.read_conversations(rendered).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", log[0][5]), ("assistant", "Hello"), ("user", "yes"), ("assistant", "</s>|>")]
    assert read[1].learned == "Hello</s>|>" and [tuple(t) for t in read[2].turns] == [("", "")]
    assert read[1].formatted.count("<|end|>") == 4 and rendered.where("aggregate(mask, 0, (s, r) -> s + r.length) <> char_length(formatted)").count() == 0


def test_secrets_are_found_through_nested_encodings():
    # Made-up credentials.
    secret = "password=abcdefghijkl"
    once = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(f"see {once}".encode()).decode()
    for hidden in (once, twice, "password%3Dabcdefghijkl", "password\\u003dabcdefghijkl"):
        assert secret_scan.scan_text(f"é {hidden} end") == ([], [("assign", 2, 2 + len(hidden))])
    assert secret_scan.scan_text(f"{secret} token=short") == ([("assign", 0, len(secret))], [])


def test_escaped_secrets_are_read_with_the_text_around_them():
    # Made-up credentials.
    for value in ("abc%64efghijklmnop", "abc\\u0064efghijklmnop", "abc%2564efghijklmnop"):
        text = f'é password = "{value}" end'
        assert secret_scan.scan_text(text) == ([], [("assign", 2, text.index('" end'))])


def test_secrets_are_found_however_deep_or_far_they_lie():
    # Made-up credentials.
    secret = b"password=abcdefghijkl"
    filler = b"one two three four,\n" * 1_000_000
    packed = [gzip.compress(filler + secret), gzip.compress(b"first") + gzip.compress(secret), gzip.compress(gzip.compress(secret)), zlib.compress(filler + secret)]
    packed += [zstandard.compress(filler) + zstandard.compress(secret)]
    for data in packed:
        token = base64.b64encode(data).decode()
        assert secret_scan.scan_text(f"é {token} end") == ([], [("assign", 2, 2 + len(token))])
    lines = base64.encodebytes(b"see password=abcdefghijkl " * 9).decode()
    for after in ("", "Next words"):
        _, hidden = secret_scan.scan_text(lines + after)
        assert ("assign", 0) in {span[:2] for span in hidden}
    for nested in ("%" + "25" * 50_000 + "3D", "\\u005c" + "u005c" * 50_000 + "u003d", "%5cu0025" * 1 + "5cu0025" * 50_000 + "3D"):
        text = f"password{nested}abcdefghijkl"
        assert ("assign", 0, len(text)) in secret_scan.scan_text(text)[1]


def test_personal_data_takes_time_in_proportion_to_length(spark):
    # Made-up addresses.
    rows = [(1, "a@" + "b." * 100_000 + "c"), (2, "x@y.zz " * 100_000)]
    found = {r.id: r.email for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert [(s.start, s.stop) for s in found[1]] == [(0, len(rows[0][1]))]
    assert [(s.start, s.stop) for s in found[2]] == [(7 * k, 7 * k + 6) for k in range(100_000)]


def test_windows_are_as_full_whatever_the_session_settings(spark):
    rows = [(k, "x" * 50, f"s{k}", "", 0) for k in range(300)]
    docs, before = spark.createDataFrame(rows, SHAPE), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        assert packing.pack_documents(docs, cluster=F.col("doc_id"), capacity=500).select("window").distinct().count() == 30
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_repeated_lines_without_spaces_go(spark):
    # Made-up copyright line and heading.
    line, heading = "版权所有侵权必究，未经许可不得转载。", "目录"
    rows = [(1, f"甲\n{heading}\n{line}"), (2, f"乙\n{heading}\n{line}")]
    assert {r.id: r.text for r in repeated_lines.remove_repeated_lines(table(spark, rows)).collect()} == {1: rows[0][1], 2: f"乙\n{heading}"}


def test_personal_data_equals_plain_regular_expressions(spark):
    # Made-up addresses and numbers; the cards and the first IBAN have right checksums.
    text = "a@b.c_d@e.f x@y@z.com 1.2.3.4.5.6.7.8 300.1.2.3.4 +1 (234) 567-8901 x 4111 1111 1111 1111; 4111-1111-1111-1112 é😀 m@x.org.. GB82WEST12345698765432, GB83WEST12345698765432"
    r = personal_data.find_personal_data(table(spark, [(1, text)])).first()
    at = {k: [text[s.start : s.stop] for s in r[k]] for k in personal_data.KINDS}
    assert at == {
        "email": ["a@b.c", "_d@e.f", "y@z.com", "m@x.org"],
        "ip": ["1.2.3.4", "5.6.7.8"],
        "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (234) 567-8901"],
        "iban": ["GB82WEST12345698765432"],
    }
    assert "<iban>" in personal_data.mask_personal_data(table(spark, [(1, text)])).first().text


def test_ibans_end_where_their_country_says(spark):
    # Made-up sentences around the usual sample IBAN.
    ibans = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]
    rows = [(k, f"to {iban} {after}") for k, (iban, after) in enumerate(itertools.product(ibans, ["The account", "BIC COBADEFF", "12345", ""]))]
    found = personal_data.find_personal_data(table(spark, rows)).collect()
    assert {r.id: [rows[r.id][1][s.start : s.stop] for s in r.iban] for r in found} == {k: [ibans[k // 4]] for k, _ in rows}


def test_pieces_equal_the_library_and_read_back(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load_pieces(path), SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "  a   b  ", "日本語 text 😀\n\n x\t", "hello" * 400, "a" * 17 + " " * 9]
    texts += [r.text for r in read_plain(spark, data_dir("sf0.001"), "documents").collect()]
    docs = table(spark, list(enumerate(texts)))
    found = pieces.decode_column(pieces.encode_column(docs, model, "text", "ids"), model, "ids", "back").orderBy("doc_id").collect()
    assert [r.ids for r in found] == library.encode([t or "" for t in texts]) and [r.back for r in found] == [t or "" for t in texts]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-50, 50, (300, 6)), np.ones((40, 6), int)])
    frame = spark.createDataFrame([(k, v.astype(float).tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [])], "id long, vector array<double>")
    found = metric_tree.nearest_by_product(frame, "id % 20 = 0", k=5, tree_rows=60, query_rows=6).collect()
    best = {}
    for r in sorted(found, key=lambda r: r.rank):
        best.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, len(vectors), 20):
        scores = sorted((-int(v @ vectors[q]), k) for k, v in enumerate(vectors) if k != q)[:5]
        assert best[q] == [(k, -s) for s, k in scores]
    assert metric_tree.nearest_by_product(frame.limit(0), "true").count() == 0


def test_queries_go_only_where_a_better_score_may_be(spark):
    rng = np.random.default_rng(2)
    centres = 4000 * np.eye(8, dtype=int)
    vectors = [*(centres[k % 8] + rng.integers(-9, 9, 8) for k in range(800)), [1, 2], [3, 4], [0] * 8]
    frame = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(vectors)], "id long, vector array<double>")
    found = {}
    for r in metric_tree.nearest_by_product(frame, "id % 10 = 0", k=4, tree_rows=40, query_rows=10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, len(vectors), 10):
        scores = sorted((-int(np.dot(v, vectors[q])), k) for k, v in enumerate(vectors) if k != q and len(v) == len(vectors[q]))[:4]
        assert found[q] == [(k, -s) for s, k in scores]
    pivots = {8: (0, centres.astype(float))}
    route = metric_tree._router(pivots, {k: (k, 1, 40.0) for k in range(8)}).func
    assert route(pd.Series([centres[3]]), pd.Series([15e6])).tolist() == [[3]] and len(route(pd.Series([centres[3]]), pd.Series([np.nan]))[0]) == 8


def test_pipeline_keeps_clean_documents_and_columns(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = read_plain(spark, data_dir("sf0.001"), "documents")
    kept = pipeline.without_near_copies(spark, docs, data_dir("sf0.001"))
    for stage in (pipeline.without_repeated_lines, pipeline.without_personal_data):
        assert stage(spark, kept, "").columns == docs.columns
    assert pipeline.run(spark, data_dir("sf0.001")).select("doc_id").distinct().count() > 0.8 * docs.count()


def test_near_copies_go_row_by_row(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    one, other = (" ".join(f"{c}{k}" for k in range(30)) for c in "ab")
    rows = [(1, one), (1, one), (2, one), (3, one), (3, other), (None, other), (None, other), (None, None), (None, None), (4, ""), (5, "")]
    kept = pipeline.without_near_copies(spark, table(spark, rows), "")
    assert kept.columns == table(spark, rows).columns
    assert sorted(str(r.text) for r in kept.collect()) == ["", "", "None", one, other]
