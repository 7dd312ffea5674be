"""The corpus jobs on whole tables, odd rows included, against plain Python and the tokenizers' own libraries."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from driftsync.llm import jobs
from driftsync.sources.tables import read_plain
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def texts(spark, folder) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text or "") for r in read_plain(spark, data_dir(folder), "documents").select("doc_id", "text").collect()]


def rows(frame, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


@FOLDERS
def test_document_groups(spark, folder):
    sets, holders = {}, defaultdict(set)
    for id_, text in texts(spark, folder):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        sets[id_] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        for shingle in sets[id_]:
            holders[shingle].add(id_)
    group = {k: k for k in sets}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, found in sets.items():
        for b, common in Counter(b for s in found for b in holders[s] if b < a).items():
            if 100 * common >= 90 * (len(found) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    expected = sorted(((k, len(s), top(k)) for k, s in sets.items()), key=repr)
    assert rows(jobs.document_groups(spark, data_dir(folder)), "doc_id", "n_shingles", "component_id") == expected


@FOLDERS
def test_document_secrets(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for id_, text in texts(spark, folder):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        expected.append((id_, *(sum(s[1] == k for s in spans) for k in range(3)), sha(listed)))
    found = jobs.document_secrets(spark, data_dir(folder))
    assert rows(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected, key=repr)


@FOLDERS
def test_document_personal_data(spark, folder):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def digits(text):
        return re.sub("[^0-9]", "", text)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(p) <= 255 for p in h.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda h: 16 <= len(digits(h)) <= 19 and luhn(digits(h))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 8 <= len(digits(h)) <= 15),
    }
    expected = []
    for id_, text in texts(spark, folder):
        found = {kind: [m.span() for m in re.finditer(pattern, text) if valid(m[0])] for kind, (pattern, valid) in kinds.items()}
        expected.append((id_, *map(len, found.values()), sha(",".join(f"{kind}:{a}:{b}" for kind, spans in found.items() for a, b in spans))))
    found = jobs.document_personal_data(spark, data_dir(folder))
    assert rows(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(expected, key=repr)


@FOLDERS
def test_nearest_embeddings(spark, folder):
    vectors = []
    for r in read_plain(spark, data_dir(folder), "embeddings").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            vectors.append((r.vec_id, np.array([math.floor(1024 * float(x)) for x in r.embedding], np.int64)))
    ids, table = np.array([k for k, _ in vectors]), np.stack([v for _, v in vectors])
    expected = []
    for query, vector in vectors:
        if query % 100 == 0:
            best = sorted((-s, k) for s, k in zip((table @ vector).tolist(), ids.tolist()) if k != query)[:10]
            expected += [(query, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert rows(jobs.nearest_embeddings(spark, data_dir(folder)), "query_id", "rank", "vec_id", "score") == sorted(expected, key=repr)


@FOLDERS
def test_document_tokens_equal_the_library(spark, folder):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library, expected = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), []
    for id_, text in texts(spark, folder):
        ids = library.encode_ordinary(text)
        expected.append((id_, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text)))
    found = jobs.document_tokens(spark, data_dir(folder))
    assert rows(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=repr)


@FOLDERS
def test_document_alignment_equals_a_walk_over_the_libraries_tokens(spark, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    def path(name):
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    first, second = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        data_a = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    names = {k: second.id_to_piece(k) for k in range(second.get_piece_size())}
    data_b = {k: bytes([int(n[1:-1], 16)]) if second.is_byte(k) else n.replace("▁", " ").encode() for k, n in names.items()}

    found, counts = {}, Counter()
    for id_, text in texts(spark, folder):
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        if not text or not b"".join(map(data_a.get, a)) == b"".join(map(data_b.get, b)) == f" {text}".encode():
            found[id_] = None
            continue
        stops = [np.cumsum([len(data[k]) for k in ids]).tolist() for data, ids in ((data_a, a), (data_b, b))]
        links, groups, i, j, since = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = stops[0][i], stops[1][j]
            i, j = i + (x <= y), j + (y <= x)
            if x == y:
                groups.append("|".join(",".join(map(str, ids[k:m])) for ids, k, m in ((a, since[0], i), (b, since[1], j))))
                since = (i, j)
        found[id_] = (len(a), len(b), groups, links)
        counts.update(links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = []
    for id_, one in found.items():
        if one is None:
            expected.append((id_, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = one
        best = sum(counts[link] == most[link[1]] for link in links)
        expected.append((id_, n_a, n_b, len(groups), len(links), best, sum(map(counts.get, links)), sha(";".join(groups))))
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert rows(jobs.document_alignment(spark, data_dir(folder)), *columns) == sorted(expected, key=repr)


@FOLDERS
def test_every_document_has_one_toxicity_row_and_pieces_and_places(spark, folder):
    root, docs = data_dir(folder), texts(spark, folder)
    for r in jobs.document_toxicity(spark, root).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    pieces = jobs.document_pieces(spark, root)
    assert rows(pieces, "doc_id") == sorted([(k,) for k, _ in docs], key=repr) and pieces.where("NOT round_trip").count() == sum("▁" in t for _, t in docs)
    placed = Counter()
    for r in jobs.packed_windows(spark, root).collect():
        placed[r.doc_id] += r.length
    assert placed == Counter({k: len(t) for k, t in docs})


@FOLDERS
def test_kept_and_removed_lines_make_up_each_document(spark, folder):
    whole = dict(texts(spark, folder))
    for r in jobs.documents_without_repeated_lines(spark, data_dir(folder)).collect():
        text, at, kept = whole[r.doc_id], 0, []
        for start, stop in r.removed:
            kept.append(text[at:start])
            at = stop
        # Only line breaks and spaces beside a removed part may go with it.
        assert "".join((r.text or "").split()) == "".join("".join([*kept, text[at:]]).split()) and r.n_removed == len(r.removed)
