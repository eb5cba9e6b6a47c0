"""The text operators against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venuelens.llm import (
    byte_bpe,
    entropy_coder,
    fingerprints,
    line_dedup,
    near_duplicates,
    packing,
    pii,
    quality_rules,
    token_files,
    url_filter,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORD = re.compile("[^\x20\x09-\x0d]+")
COLUMNS = "doc_id long, text string, source string, n_chars long, kind string, passages int, row string"


def made_up_texts() -> list[str | None]:
    rnd = random.Random(7)
    words = ["the", "Thing,", "naïve", "中文", "a", "edge.", "42", "x", "Ünder", "it's", "😀", "line"]
    texts: list[str | None] = [None, "", " ", "one", "\n\n", "a  b\n c\t", "z" * 5000, "the thing\n" * 400]
    for _ in range(40):
        texts.append(" ".join(rnd.choice(words) + rnd.choice(["", "", "\n"]) for _ in range(rnd.randint(1, 90))))
    near = [f"word{i}" for i in range(60)]
    texts += [" ".join(near), " ".join(near), " ".join([*near[:58], "other", near[59]]), " ".join(near[:30] * 2)]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns carry names that the operators use inside."""
    full = [(i, t, "host" if i % 2 else None, len(t or ""), "k", 1, "r") for i, t in rows]
    return spark.createDataFrame(full, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def token_ids(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_covers_every_token_once(docs, token_ids):
    found = packing.pack_documents(docs, TOKENIZER).toPandas()
    for doc_id, pieces in found.sort_values("piece").groupby("doc_id"):
        ids = token_ids.pop(doc_id) if doc_id in token_ids else pytest.fail("unknown document")
        assert pieces.length.sum() == len(ids) and (pieces.length[pieces.piece > 0] == 1024).all()
        assert [crc32(ids[s : s + n]) for s, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
        token_ids[doc_id] = ids
    assert set(found.doc_id) == set(token_ids)
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert list(pieces.offset) == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 1024


def test_fillings_leave_little_room():
    counts = {int(x): 3 for x in np.random.default_rng(1).integers(1, 1024, 300)}
    fillings = packing.fullest_fillings(counts, 1024)
    used = dict.fromkeys(counts, 0)
    for filling in fillings:
        assert sum(length * copies for length, copies in filling.parts) <= 1024
        for length, copies in filling.parts:
            used[length] += filling.times * copies
    assert used == counts
    room: list[int] = []  # best fit in decreasing order, for comparison
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        if not fitting:
            fitting = [len(room)]
            room.append(1024)
        room[min(fitting, key=room.__getitem__)] -= length
    assert sum(f.times for f in fillings) <= len(room)


def test_entropy_coder_round_trip():
    rnd = np.random.default_rng(2)
    for ids in (rnd.zipf(1.3, 70_000) % 50_000, np.zeros(10, int), np.array([7]), rnd.integers(0, 9, 1025)):
        ids = ids.astype(np.uint32)
        table = entropy_coder.FrequencyTable.of(ids)
        block = entropy_coder.BlockEncoder(table).encode(ids)
        assert (entropy_coder.BlockDecoder(table).decode(block, len(ids)) == ids).all()


def test_token_files_round_trip(spark, docs, token_ids, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    token_files.write_token_files(docs, str(tmp_path / "files"), TOKENIZER)
    start = 0
    for row in token_files.read_documents(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        ids = token_ids[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert start == sum(map(len, token_ids.values()))


def test_byte_bpe_equals_the_rank_based_library(docs, rows):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, RANKS)
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode_documents(encoded, RANKS).collect()}
    found = {r.doc_id: r for r in encoded.collect()}
    for doc_id, text in rows:
        text = text or ""
        ids = reference.encode_ordinary(text)
        assert found[doc_id].ids == ids and decoded[doc_id] == text.encode()
        assert found[doc_id].starts == (reference.decode_with_offsets(ids)[1] if ids else [])


def test_line_dedup_equals_brute_force(spark):
    rnd = random.Random(4)
    pool = [" ".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(0, 6))) for _ in range(12)]
    rows = [(i, "\n".join(rnd.choice(pool) for _ in range(rnd.randint(1, 9)))) for i in range(150)]
    seen, expected = {}, {999: None}
    for doc_id, text in rows:
        lines, gone = text.split("\n"), set()
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(line.strip() for line in lines[first : last + 1])
                if sum(len(line.split()) for line in run) >= 8 and run in seen:
                    document, start = seen[run]  # the first copy stays whole, also where the later one overlaps it
                    gone.update(range(max(first, start + len(run)) if document == doc_id else first, last + 1))
                seen.setdefault(run, (doc_id, first))
        expected[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string").withColumn("line", F.lit(1))
    found = line_dedup.delete_repeated_passages(docs, 8)
    assert found.columns == ["doc_id", "text", "line", "removed_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_repeated_beginnings_are_ranked_in_order(spark):
    rnd = random.Random(3)
    names = [(rnd.randint(0, 9), rnd.randint(0, 9)) for _ in range(120)]
    named = spark.createDataFrame([(i, *name) for i, name in enumerate(names)], "place long, rank int, next_rank int")
    found = {r.place: r["rank"] for r in line_dedup._ranked(named, ["rank", "next_rank"]).collect()}
    assert set(found) == {i for i, name in enumerate(names) if names.count(name) > 1}
    for i in found:
        assert all((found[i] < found[j]) == (names[i] < names[j]) for j in found)


def test_the_first_copy_of_a_passage_stays_whole(spark):
    line = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "\n".join([line] * 3)), (2, f"new\n{line}\n{line}")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.delete_repeated_passages(docs).collect()}
    assert found == {1: f"{line}\n{line}", 2: "new"}


def test_near_duplicates_equal_brute_force(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, component = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[j : j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    for _ in rows:
        for i, one in sets.items():
            for j, other in sets.items():
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    component[i] = component[j] = min(component[i], component[j])
    found = near_duplicates.near_duplicate_groups(docs, 2, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_parities_never_differ_more_than_the_sets():
    rnd = np.random.default_rng(4)
    for size in (1, 40, 500, 5000):
        one, other = (np.unique(rnd.integers(0, 2 * size, size)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in "ab")
        differing = near_duplicates.set_parity(one) ^ near_duplicates.set_parity(other)
        assert sum(int(x & (2**64 - 1)).bit_count() for x in differing.tolist()) <= len(np.setxor1d(one, other))


def test_pages_of_one_template_stay_apart(spark):
    # Made-up pages that share most words but not enough; two of them have a near copy.
    rnd = random.Random(9)
    template = [f"t{i}" for i in range(400)]
    rows = [(i, " ".join([*template, *(f"p{i}x{rnd.random()}" for _ in range(90))])) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " one more") for i in (3, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 2, 80).collect()}
    assert found == {i: i for i, _ in rows} | {1003: 3, 1005: 5}


def test_quality_measures_equal_brute_force(docs, rows):
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_lines_that_a_host_repeats_deplete_a_document(spark):
    # Made-up texts: a footer of ten words that every document has, and one document that has little else.
    footer = "subscribe to our weekly letter and follow us on everything"
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) + "\n" + footer for i in range(30)]
    texts.append("\n".join(["alpha beta", footer, footer + ".", footer, footer]))
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs, most_repeated_percent=100, least_left_percent=50).collect()}
    assert found[0].kept and found[0].common_words == 0
    assert found[1].kept and found[1].common_words == 10
    assert not found[30].kept and not found[30].base_failed


def test_texts_lose_their_common_lines(spark):
    # Made-up texts: a notice that every document has, in other spellings and twice in one, beside lines of their own.
    notice = "Read our 12 terms  of use"
    texts = [f"own {chr(97 + i)}\n{notice}\n\nlast {chr(97 + i)}" for i in range(25)]
    texts += [f"read our 99 terms of USE\nσΣ İ\n{notice}", "nothing in common", None, notice]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(3, texts[3], "a", 2), (None, notice, None, 3), (40, notice, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, left_text int")
    found = quality_rules.remove_common_lines(docs, quality_rules.judge_documents(docs)).collect()
    expected = {i: f"own {chr(97 + i)}\n\nlast {chr(97 + i)}" for i in range(1, 25)} | {25: "σΣ İ", 28: ""}
    assert len(found) == len(rows) and {r.doc_id: r.left_text for r in found if r.left_text is not None} == expected
    assert [r.left_text for r in found if r.doc_id == 3] == [expected[3]] * 2


def test_a_long_notice_survives_once(spark):
    # Made-up texts: pages with a notice of 24 words and one other; the first of them is too repetitive to be kept.
    notice = " ".join(f"notice{letter}" for letter in "abcdefghijklmnopqrstuvwx")
    texts = ["\n".join([notice] * 3), *[f"{notice}\n{chr(97 + i)}" for i in range(25)]]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()] == [1]


def test_the_size_of_a_host_does_not_change_verdicts(spark):
    # Made-up texts: of every hundred, three are little more than an ordinary line, and ten little more than a notice.
    lines = [" ".join(word + letter for letter in "abcdefghijklmn") for word in ("plain", "notice")]

    def text(i: int) -> str:
        own = "".join(chr(97 + int(digit)) for digit in str(i))
        if i % 100 < 13:
            return "\n".join([*[lines[i % 100 >= 3]] * 2, own])
        return " ".join(f"{own}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")

    rows = [(i + start, text(i), host) for host, start, n in (("a", 0, 500), ("b", 10_000, 2500)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(docs, most_repeated_percent=100).where("doc_id % 10000 >= 100").collect()
    for host in "ab":
        kept = {r.doc_id % 100 for r in judged if r.host == host and r.kept}
        lost = {r.doc_id % 100 for r in judged if r.host == host and not r.kept}
        assert kept == {*range(3), *range(13, 100)} and lost == set(range(3, 13))


def test_winnowing_keeps_equal_texts_and_shared_runs(docs, rows, spark):
    texts = dict(rows)
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(docs).collect()}
    for doc_id, following in zip(order, [*order[1:], order[0]]):
        text, other, row = texts[doc_id] or "", texts[following] or "", found[doc_id]
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and (text != other or row.near_next == 1)
    run = " ".join(f"s{i}" for i in range(fingerprints.GRAM + fingerprints.WINDOW - 1))
    pair = spark.createDataFrame([("a b c " + run + " d e", run + " x y z")], "a string, b string")
    hashes = [fingerprints.hashes(fingerprints.winnow(F.col(c))) for c in ("a", "b")]
    assert pair.select(F.size(F.array_intersect(*hashes))).first()[0] >= 1


def test_pii_spans_and_learned_contexts(spark):
    # Made-up identifiers. Numbers after "cardno" mostly pass the check digit; the last one doesn't.
    valid = ["4111111111111111", "5500005555555559", "4012888888881881", "5105105105105100", "4222222222222220"]
    valid = [v for v in valid if sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(v[::-1])) % 10 == 0]
    texts = [f"é cardno {v} and" for v in valid] + ["my cardno 4111111111111112 too", None, "", "a@b.co_x@y.zz 1.2.3.4.5.6.7.8 +1 (017) 555-7713"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs, least_strings=len(valid), least_score=0.5).collect()}
    written = lambda spans: [f"{s.kind}:{s.start}:{s.end}" for s in spans]
    assert written(found[0].base) == ["card:9:25"]
    assert written(found[len(valid)].base) == [] and written(found[len(valid)].spans) == ["card:10:26"]
    assert written(found[len(texts) - 1].base) == [
        "email:0:6", "email:6:13", "ip:14:21", "ip:22:29", "phone:30:47"
    ]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] == "é cardno [CARD] and" and masked[len(valid) + 1] is None


def test_base_spans_equal_plain_patterns(spark):
    # Made-up texts of the characters that the patterns are made of.
    def luhn(digits: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
    }
    rnd = random.Random(11)
    pieces = ["1.2.3.4", "a@b.c", "+1 (017) 555-7713", "4111 1111 1111 1111", "é", "\n", "😀 ", "x", "999.", "@", "+", "-", " ", "7"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 14))) for _ in range(600)]
    texts.append("call a@b.c or 1.2.3.4\n" * 1500)  # more spans than are gathered at a time
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        expected = []
        for rank, (kind, (pattern, valid)) in enumerate(patterns.items()):
            for match in re.finditer(pattern, texts[row.doc_id]):
                if valid(match[0], re.sub("[^0-9]", "", match[0])):
                    expected.append((match.start(), rank, kind, match.end(), match[0]))
        assert [(s.start, s.kind, s.end, s.value) for s in row.base] == [(a, k, b, v) for a, _, k, b, v in sorted(expected)]
        raw = texts[row.doc_id].encode()
        assert all(raw[s.first_byte : s.end_byte].decode() == s.value for s in row.spans)
        added = [s for s in row.spans if s not in row.base]
        assert not any(s.start < b.end and b.start < s.end for s in added for b in row.base)


def test_numbers_in_other_forms_are_learned(spark):
    # Made-up numbers: phones with and without "+", and cards in groups of four, the last with a wrong check digit.
    def card(i: int) -> str:
        digits = f"41111111111{i:04}"
        total = sum(int(c) if k % 2 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(digits[::-1]))
        digits += str(-total % 10)
        return " ".join(digits[k : k + 4] for k in range(0, 16, 4))

    texts = [f"please call +1 (743) 555-{i:04} or use visa {card(i)} now" for i in range(60)]
    others = ["1 (743) 555-3824", "(743) 555-3825", "743-555-3826", "7435553827"]
    texts += [f"please call {number}, thanks" for number in others]
    texts += ["please use visa 4111 1111 1111 1112 now", "room 743-555-3828 is taken", "order 12 of 2024-05-06"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in pii.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert set(masked[:60]) == {"please call [PHONE] or use visa [CARD] now"}
    assert masked[60:64] == ["please call [PHONE], thanks"] * 4
    assert masked[64:] == ["please use visa [CARD] now", *texts[65:]]


def test_url_rules(spark):
    urls = [None, "no scheme", "HTTP://A.Org/x?y", "http://example.org/es/1", "http://www.example.org/en/12#t", "x://b.com/fr/", "x://b.com/de/a", "x://c.net"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, good int")
    judged = url_filter.judge_urls(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"])
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.org", "/x", "org/", "allow") and found[3][2:] == ("example.org/es/", "block")
    assert found[4][2:] == ("example.org/en/1", "block") and found[5][2:] == ("com/fr/", "allow")
    assert found[6][2:] == ("com/de/", "block") and found[7] == ("c.net", "", None, "allow")


def test_bad_templates_are_blocked(spark):
    # Made-up pages: one branch of a host is labelled bad throughout.
    rows = [(i, f"http://h.net/{'spam' if i % 2 else 'news'}/{i}", 1 - i % 2) for i in range(200)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int"), [], ["x.y/"])
    assert {(r.branch, r.verdict) for r in judged.collect()} == {("/spam/*", "block"), ("/news/*", "allow")}


def test_small_and_deep_branches_are_judged_by_their_own_labels(spark):
    # Made-up pages: of 25 sections with 4 % of the pages each, one is bad throughout. On another host good and bad part
    # at the tenth segment, and on a third only section and subsection together tell them apart.
    urls = [(f"http://big.net/s{i % 25}/{i}", i % 25 != 7) for i in range(2500)]
    urls += [(f"http://deep.net/a/b/c/d/e/f/g/h/i/{'xy'[i % 2]}/{i}", i % 2 == 0) for i in range(200)]
    urls += [(f"http://mixed.net/{'ab'[i % 2]}/{'xy'[i // 2 % 2]}/{i}", i % 2 == i // 2 % 2) for i in range(400)]
    rows = [(i, url, int(good)) for i, (url, good) in enumerate(urls)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int"), [], ["x.y/"])
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == {i for i, _, good in rows if not good}


def test_deep_paths_take_few_steps(spark, monkeypatch):
    # Made-up pages: one branch is 500 segments deep, and good and bad part at its end.
    deep = "/".join(f"d{i % 7}" for i in range(500))
    urls = [(f"http://trap.net/{deep}/{'xy'[i % 2]}/{i}", i % 2 == 0) for i in range(100)]
    urls += [(f"http://trap.net/{deep[: 3 * i - 1]}", True) for i in range(1, 40)]
    rows = [(i, url, int(good)) for i, (url, good) in enumerate(urls)]
    steps = []
    monkeypatch.setattr(url_filter, "stored", lambda df, write=url_filter.stored: steps.append(1) or write(df))
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int"), [], ["x.y/"])
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == {i for i, _, good in rows if not good}
    assert len(steps) < 40


def test_empty_tables_stay_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, n_chars long")
    assert packing.pack_documents(empty, TOKENIZER).count() == 0
    assert line_dedup.delete_repeated_passages(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert quality_rules.judge_documents(empty).count() == 0
    assert fingerprints.fingerprint_with_edits(empty).count() == 0
    assert pii.mask_personal_data(empty).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "files"), TOKENIZER)
    assert token_files.read_documents(spark, str(tmp_path / "files")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, good int")
    assert url_filter.judge_urls(pages, ["org/"], []).count() == 0
