"""Corpus operators against plain Python on small rows made up for the tests."""
import hashlib
import os
import random
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rulegrove.llm import (exact_dedup, language, packing, pages, pieces, quality, quotes, repeats, sharding, simhash,
                           tables)

WORDS = ("river stone window garden silver morning letter market bridge winter orange candle "
         "doctor farmer little yellow simple forest button island").split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * (rng.random() < 0.2) for _ in range(n)) + "."


LONG = prose(1, 60)
TEXTS = [
    None, "", " \n\t ", "one", prose(2, 40), prose(2, 40), prose(2, 40).replace(" ", "  \n", 1), LONG,
    prose(3, 30) + "\n" + LONG + "\n" + prose(4, 30), LONG[5:] + " é梦🙂", "same " * 60, prose(5, 3000), "é" * 80, "x" * 49,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and long texts, copies, and columns with clashing names."""
    rows = [(i, t, "x", i, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, length long, kept string") \
        .repartition(3)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_exact_groups(docs):
    found = by_id(exact_dedup.exact_groups(docs))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(plain):
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (plain.index(text), plain.count(text), plain.index(text) == i)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


def test_bk_trees_find_every_close_pair():
    rng = random.Random(4)
    prints = list({sum(1 << b for b in rng.sample(range(12), rng.randrange(7))) for _ in range(300)})
    tree = simhash.BKTree()
    for p in prints:
        tree.add(p)
    for p in prints:
        assert sorted(tree.within(p, 2)) == sorted(q for q in prints if (p ^ q).bit_count() <= 2)


def test_near_links_reach_two_bits_and_no_further(spark):
    prints = [0, 0b11, 0b1111, 1 << 63, (1 << 63) | (1 << 20), 0xFF << 30, (0xFF << 30) ^ (7 << 50)]
    owners = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)],
                                   "print long, rep long")
    groups = simhash.connected_components(simhash.near_links(owners, 2), "x", "y")
    assert {r.node: r.component for r in groups.collect()} == dict.fromkeys(range(5), 0)


def test_simhash_groups(docs):
    found = by_id(simhash.near_duplicate_groups(docs))
    assert found[0].fingerprint == "0" * 16 and {found[i].component_id for i in (0, 1, 2)} == {0}
    assert {found[i].component_id for i in (4, 5, 6)} == {4}
    assert found[7].component_id == 7


def test_repeats_match_a_search_through_all_windows(docs):
    found, seen = by_id(repeats.without_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        windows = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        seen.update(windows)
        kept = bytes(b for q, b in enumerate(data) if q not in gone)
        assert (found[i].n_removed, found[i].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
        assert found[i].n_spans == sum(q - 1 not in gone for q in gone)
    cut = by_id(repeats.cut_repeats(docs))
    assert cut[0].text is None and cut[5].text == "" and cut[4].text == TEXTS[4]


def test_a_phrase_beside_other_words_never_fills_one_task(spark):
    # Made-up texts with one phrase of 40 bytes; every third also shares some of the words beside it.
    phrase = "All rights reserved by the first writers."[:40]
    texts = [hashlib.sha256(b"%d" % i).hexdigest() + (f"{i % 7:012}" if i % 3 == 0 else "") + phrase
             + hashlib.sha256(b"-%d" % i).hexdigest() for i in range(900)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).localCheckpoint()
    blocks = repeats.text_blocks(rows).localCheckpoint()
    expected, seen = {}, set()
    for i, text in enumerate(texts):
        windows = [text[p:p + 50] for p in range(len(text) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        seen.update(windows)
        expected[i] = len(gone)
    assert any(expected.values())
    for most_runs in (3, 50):  # too many runs in each block, or only in all blocks together
        meeting = {}
        for r in repeats.matching_runs(blocks, most_runs).where("bucket is not null").collect():
            for k in range(0, len(r.key), 8):
                meeting[r.key[k:k + 8]] = meeting.get(r.key[k:k + 8], 0) + 1
        assert max(meeting.values()) <= max(most_runs, 3)
        found = {}
        data = {r.block: r for r in blocks.collect()}
        for r in repeats.repeated_spans(blocks, most_runs).collect():
            spans = memoryview(bytes(r.spans)).cast("q").tolist()
            found.setdefault(r.block, set()).update(q for a, b in zip(spans[::2], spans[1::2]) for q in range(a, b))
        for block, r in data.items():
            ids, ends = (memoryview(bytes(x)).cast("q").tolist() for x in (r.ids, r.ends))
            for doc, a, b in zip(ids, [0, *ends], ends):
                assert sum(q in found.get(block, ()) for q in range(a, b)) == expected[doc]


def test_maximal_repeats_list_all_occurrences():
    text = "banana"
    order = sorted(range(6), key=lambda i: text[i:])
    common = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    left = [ord(text[i - 1]) if i else -1 for i in order]
    found = {(text[order[a]:order[a] + n], frozenset(order[a:b + 1]))
             for a, b, n, _ in repeats.maximal_repeats(common, left, order)}
    assert found == {("a", frozenset({1, 3, 5})), ("ana", frozenset({1, 3}))}


def test_packing_is_gapless_and_near_the_bound(spark, docs):
    rows = packing.pack_documents(docs, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for i, text in enumerate(TEXTS):
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert ids == b"".join(x.to_bytes(4, "little") for x in expected)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


def test_end_marks_in_a_text_have_their_own_id(spark):
    # Made-up texts that hold the tokenizer's end mark, whole, doubled and cut short.
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "é梦 \n<|endoftext|>  it's", "<|endoftext| >"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(packing.pack_documents(rows, with_ids=True))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text).ids + [packing.END_ID]
        assert bytes(found[i].ids) == b"".join(x.to_bytes(4, "little") for x in expected)


@pytest.mark.parametrize("seed", range(8))
def test_plans_place_every_piece_once(seed):
    rng = random.Random(seed)
    lengths = {rng.randint(1, 100): rng.randint(1, 9) for _ in range(rng.randint(1, 25))}
    plan, used, placed = packing.Plan(dict(lengths), 100), {}, dict.fromkeys(lengths, 0)
    for n, entries in plan.entries.items():
        for first, count, sequence, offset, each in entries:
            assert first == placed[n]
            placed[n] += count
            for k in range(count):
                used.setdefault(sequence + k // each, []).append((offset + k % each * n, n))
    assert placed == lengths
    for parts in used.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 100
    assert len(used) == plan.sequences <= -(-sum(n * c for n, c in lengths.items()) // 100) * 1.3 + 2


def test_piece_ids_equal_the_library(spark, docs):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    found = by_id(pieces.encode_texts(docs, tables.tokenizer_file(spark, pieces.MODEL)))
    for i, text in enumerate(TEXTS):
        assert found[i].ids == library.encode(text or "")
        assert found[i].decoded == library.decode(library.encode(text or ""))


def test_quality_counts_and_line_model(spark, docs):
    counts = quality.measure("a b c d e\na b c d e\n#x")[0]
    assert counts == (11, 12, 1, 1, 10)
    good = [(i, prose(i, 60).replace("stone", "stone,\n"), 1) for i in range(30)]
    bad = [(100 + i, "\n".join(f"{w.upper()}!! | ## {w}" for w in prose(i, 50).split()), 0) for i in range(30)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    field = quality.fit_line_field(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert {r.kept == (r.doc_id < 100) for r in quality.judge(rows, field).collect()} == {True}
    judged = by_id(quality.judge(docs, None))
    assert judged[0].base_failed and not judged[0].kept and judged[4].kept and judged[10].base_failed


def test_language_of_held_out_texts(spark, docs):
    kinds = {"aa": "ka to mi re sona tuli ", "bb": "the strength of wharves ", "cc": "größe über straße für "}
    rows = spark.createDataFrame(
        [(i, " ".join(random.Random(i).choices(kinds[k].split(), k=40)), k) for i, k in enumerate(sorted(kinds) * 40)],
        "doc_id long, text string, lang string")
    net = language.fit_language_net(rows)
    held = rows.where(language.held_out()).join(language.identify(rows, net), "doc_id").collect()
    assert held and sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    assert by_id(language.identify(docs, net))[0].lang_pred == language.UNKNOWN


def test_shards_are_runs_of_equal_size(docs):
    rows = docs.selectExpr("doc_id", "kept", "length(text) size", "component_id shard_name")
    found = sharding.shard_rows(rows, ["kept", "size"], "doc_id", shards=4).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert all(v == list(range(len(v))) for v in slots.values())


def test_pages_keep_their_article(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Head &amp; more</h1>"
            "<p>{}<p>Second <b>part</b>\n here.</article><div class='comments'><p>Nice!</div><footer>Imprint</footer>")
    rows = spark.createDataFrame([(i, page.format(prose(i, 30))) for i in range(40)] + [(90, None), (91, "")],
                                 "page_id long, html string")
    found = by_id(pages.extract(rows, pages.fit_block_labeller(rows)), "page_id")
    for i in range(40):
        assert found[i].text == f"Head & more\n\n{prose(i, 30)}\n\nSecond part here."
    assert found[90].text == found[91].text == ""


def test_quotes_link_to_the_first_writer(spark):
    # A made-up exchange of mails.
    turns = [("c", 0, "Shall we meet?"), ("c", 1, "> Shall we meet?\nYes,\nat noon."),
             ("c", 2, "> > shall  we meet?\n> Yes,\n> at noon.\nFine."), ("c", 3, "> never written\nWhat?"), ("c", 4, None)]
    rows = spark.createDataFrame(turns, "conv_id string, turn int, text string")
    found = by_id(quotes.link_quotes(rows), "turn")
    assert [(found[t].reply_to, found[t].thread, found[t].depth) for t in range(5)] == [
        (None, 0, 0), (0, 0, 1), (1, 0, 2), (None, 3, 0), (None, 4, 0)]
    assert [found[t].own_text for t in range(5)] == ["Shall we meet?", "Yes,\nat noon.", "Fine.", "What?", ""]


def test_partial_quotes_link_by_paragraph_or_line(spark):
    # A made-up exchange of mails that quote single paragraphs and lines.
    turns = [("c", 0, "Hello,\nthe hall is free.\n\nShall we\nmeet there?"), ("c", 1, "> Shall we\n> meet there?\nYes.\nBring tea.\nHello,"),
             ("c", 2, "> Hello,\n> Bring tea.\nFine."), ("c", 3, "> the hall is free.\nSince when?"), ("c", 4, "> no such line\nWhat?")]
    rows = spark.createDataFrame(turns, "conv_id string, turn int, text string")
    found = by_id(quotes.link_quotes(rows), "turn")
    assert [(found[t].reply_to, found[t].thread, found[t].n_linked) for t in range(5)] == [
        (None, 0, 0), (0, 0, 1), (1, 0, 1), (0, 0, 1), (None, 4, 0)]


def test_long_messages_with_many_quotes(spark):
    # Made up: 20,000 lines that change between own and quoted text, and a line of nothing but marks.
    lines = "\n".join("> " * (i % 2) + f"line {i}" for i in range(20_000))
    rows = spark.createDataFrame([(1, 0, lines), (1, 1, ">" * 200_000 + " x")], "conv_id long, turn int, text string")
    found = by_id(quotes.link_quotes(rows), "turn")
    assert (found[0].n_quotes, found[1].n_quotes, found[1].own_text) == (10_000, 1, "")
    assert found[0].own_text.split("\n") == [f"line {i}" for i in range(0, 20_000, 2)]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_groups(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert repeats.cut_repeats(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert sharding.shard_rows(none, ["kept"], "doc_id").count() == 0


def test_long_runs_of_spaces_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    for text in [" " * 20_000, " " * 3001 + "the end" + " " * 778 + "x\n  é", "  " + "ab" * 5000]:
        assert encoder.encode(text)[0] == encoder.library.encode(text)
