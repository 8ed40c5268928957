"""Text operators against brute force, round trips and small odd inputs.

All texts, pages and chat turns here are made up for the tests.
"""

import bisect
import hashlib
import os
import random
import re
import struct
import time
import uuid
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mandiflow.llm import (
    byte_bpe,
    chat_format,
    exact_dedup,
    html_text,
    language_id,
    line_quality,
    near_dedup,
    packing,
    repeated_spans,
    warc_fixity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(25, 120))) + "." for _ in range(30)]
    near = prose[0].split(" ")
    near[5] = "changed"
    return [
        None,
        "",
        " \n\t ",
        "one",
        "Two  words",
        "two words",
        *prose,
        prose[0],
        prose[0].replace(" ", "\n", 3),
        " ".join(near),
        "start " + prose[1][:90] + " end",
        "the same line again\n" * 40,
        "x" * 5000,
        "naïve — 日本語 🙂 don't  stop here ",
        " ".join(prose) * 3,
    ]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns whose names the operators use themselves.
    rows = [(i, t, "en", 0, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, digest string, size int").repartition(3).cache()


def _index(spark, tmp_root):
    name = f"digests_{uuid.uuid4().hex}"
    return exact_dedup.open_index(spark, name, f"{tmp_root}/{name}", buckets=4)


def test_packing_keeps_every_token_once(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(packing.cut_pieces(docs, file, window=256), window=256).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            r = pieces.pop((i, piece))
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    assert not pieces
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 256 + 1


def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "ΟΔΟΣ, İx. (don't) ... \"\"a1,\"\" ½. e\u0301. e\u0338) x\u0301, -a-b- DON'T! 's) (\" a\x01b \x01 c \x01a, Figs figs, (FIGS)"
    ids = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
    assert packing.word_encoder(file)(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_exact_dedup_and_second_load(spark, docs, texts, tmp_root):
    index = _index(spark, tmp_root)
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    for _ in range(2):
        rows = exact_dedup.deduplicate(docs, index).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected
        assert spark.table(index).count() == len(groups)
    later = docs.selectExpr("doc_id + 1000 AS doc_id", "text")
    assert exact_dedup.keep_first(later, index).count() == 0
    assert exact_dedup.keep_first(docs, index).columns == docs.columns


def test_quality_counts(docs, texts):
    rows = {r.doc_id: r for r in line_quality.judge(docs).collect()}
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_removes_page_furniture(spark):
    prose = (
        "Early in the morning the farmers drive to market, where buyers from four towns already wait;"
        " by noon most onions are sold and everybody goes home before rain sets in."
    )
    text = f"Home | News | About | Contact\n{prose}\nAll rights reserved."
    menu = "Home | News | About | Contact\n" * 2 + "a b c d e f g h i j k l m n o p"
    kept = line_quality.keep_clean(spark.createDataFrame([(1, text, 5), (2, menu, 5), (3, None, 5)], "doc_id long, text string, n_chars long"))
    (row,) = kept.collect()
    assert row.text == text.split("\n")[1] and row.n_chars == len(row.text)


def _failing(spark, lines):
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    return {r.line for r in rows.where(line_quality.line_fails(rows["line"])).collect()}


def test_quality_keeps_code_quotes_and_tables(spark):
    content = [
        ">>> total = price * weight",
        "std::vector<std::pair<int, int>> pairs;",
        "<p>Hello, world</p>",
        ">> I agree with the last point, let us do it.",
        "| Name | Price | Town |",
        "|------|-------|------|",
        "if a > b and c > d:",
        "cat access.log | sort | uniq -c",
        "data Shape = Circle | Square | Line",
    ]
    menus = ["Home | News | About | Contact", "Home > Fruit > Figs", "Accueil · À propos · Contact", "घर | समाचार | संपर्क"]
    assert _failing(spark, content + menus) == set(menus)


def test_quality_keeps_markdown_formulas_and_thai(spark):
    content = [
        "## Introduction",
        "**Note**",
        "**Name:** Bob",
        "$$",
        "a && b",
        "x ** 2",
        "For a list of all farms that sell figs in winter, click here and choose your town from the map.",
        "ตลาด " * 50,
    ]
    noise = ["Buy!! now!!", "word%%% other## more", "Click here to continue", "figs " * 50]
    assert _failing(spark, content + noise) == set(noise)


def test_quality_finds_the_copyright_sign(spark):
    notices = ["© 2024 Acme Ltd", "Copyright © 2024 Acme"]
    assert _failing(spark, [*notices, "Figs cost more in 2024."]) == set(notices)


def test_language_held_out(spark):
    rng = random.Random(3)
    vocabulary = {
        "en": "the of and with that this there which should house water thing would through".split(),
        "de": "der die und nicht ist schon haus wasser durch über möchte straße zwischen auch".split(),
    }
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    labelled = spark.createDataFrame([*rows[:60], (900, None, "en"), (901, "text", None)], "doc_id long, text string, lang string")
    model = language_id.fit(labelled)
    others = spark.createDataFrame([*rows[60:], (900, None, None), (901, "12 34!", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict(others, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[60:])
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_long_text_of_many_characters_keeps_its_language(spark):
    rng = random.Random(4)
    # Made-up languages that share 3,000 signs and have 500 of their own.
    signs = {lang: [*range(0x4E00, 0x4E00 + 3000), *range(own, own + 500)] for lang, own in (("a", 0x6000), ("b", 0x7000))}

    def text(lang, n):
        return "".join(map(chr, rng.choices(signs[lang], k=n)))

    labelled = [(i, text(lang, 3000), lang) for i, lang in enumerate("ab" * 20)]
    model = language_id.fit(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    long = [(i, text(lang, 150_000), lang) for i, lang in enumerate("abab")]
    found = language_id.predict(spark.createDataFrame(long, "doc_id long, text string, lang string"), model).collect()
    assert [r.lang_pred for r in sorted(found)] == list("abab")
    assert all(r.score > 0.5 for r in found)


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with letters of its own.
    rows = [(i, chr(0x4E00 + i % 130) * 3 + " " + chr(0x5E00 + i % 130), f"l{i % 130:03}") for i in range(260)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(docs, language_id.fit(docs)).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_bpe_equals_library_and_round_trips(docs, texts):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    coded = byte_bpe.encode(docs, file)
    for r in coded.withColumn("back", byte_bpe.decode(coded["token_ids"], file)).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(r.back).decode() == (texts[r.doc_id] or "")


def test_chats_keep_the_longest_snapshot(spark):
    a, b, c = ("user", "Hi"), ("assistant", "Hello <|im_end|>"), ("user", None)
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b], 6: [(None, "Hi")]}
    rows = [(i, n, role, text) for i, turns in logs.items() for n, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in chat_format.render(spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")).collect()}
    assert {i: (r.n_turns, r.copies) for i, r in found.items()} == {3: (3, 2), 5: (1, 1), 6: (1, 1)}
    assert found[3].chat.count("<|im_end|>") == 3


def test_chats_equal_brute_force(spark):
    # Made-up turns of two words, so that many conversations begin alike; one is very long.
    rng = random.Random(3)
    logs = {i: [(rng.choice(["user", "tool"]), rng.choice(["a", "b"])) for _ in range(rng.randint(1, 6))] for i in range(120)}
    logs |= {200: [("user", str(n)) for n in range(20_000)], 201: [("user", str(n)) for n in range(9_000)]}
    rows = [(i, n, role, text, "x", 0) for i, turns in logs.items() for n, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prefix string, place int")
    expected = {}
    for i, turns in logs.items():
        if not any(len(other) > len(turns) and other[: len(turns)] == turns for other in logs.values()):
            same = [j for j, other in logs.items() if other == turns]
            chat = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
            expected[min(same)] = (len(turns), len(same), chat)
    assert {r.conv_id: (r.n_turns, r.copies, r.chat) for r in chat_format.render(df).collect()} == expected
    assert chat_format.render(df.limit(0)).count() == 0


def test_page_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><h1>Fruit &amp; veg</h1><p>Fresh<b> today</b>"
        "<p hidden>secret<p>Buy:<ul><li>figs<li>kale</ul><script>x='</p>'</script>"
        "<table><tr><th>Name<th>Price<tr><td>fig<td>3</table>bye<br>now"
    )
    assert html_text.page_text(page) == (
        "Fruit & veg\n\nFresh today\n\nBuy:\n\n- figs\n- kale\n\nName  Price\nfig   3\n\nbye\nnow"
    )
    assert html_text.page_text("") == "" and html_text.page_text("<div>" * 3000 + "deep") == "deep"


def test_only_hidden_elements_are_left_out():
    shown = [
        'title="The hidden valley"',
        'class="nav hidden md:block"',
        "data-hidden=1",
        'title="display: none"',
        'style="backface-visibility: hidden"',
    ]
    hidden = ["hidden", 'class="a"hidden', 'HIDDEN=""', 'style="color: red; display : none"', "style=visibility:hidden"]
    for attributes in shown:
        assert html_text.page_text(f"<div {attributes}>text</div>") == "text", attributes
    for attributes in hidden:
        assert html_text.page_text(f"<div {attributes}>text</div>") == "", attributes


def test_pages_that_authors_wrote_loosely():
    pages = {
        "<html><head><title>T</title><body><p>Hello world": "Hello world",
        "<head><meta charset=utf-8>Hello": "Hello",
        '<div class="a"">Hello</div><p class="b">World</p>': "Hello\n\nWorld",
        "<p title=it's>One</p><p>Two it's</p>": "One\n\nTwo it's",
        "<svg/>after": "after",
        "<svg><path d='M0'/><text>no</text></svg>after": "after",
        "<table><td>a<td>b<tr><td>c</table>": "a  b\nc",
        "<table><tr><td><h2>Figs</h2><p>Fresh</p><ul><li>one<li>two</ul><td>side</table>end": "Figs\n\nFresh\n\n- one\n- two\n\nside\n\nend",
        "<div>" * 250 + "<p hidden>secret</p>shown": "shown",
        "5 < 6 and <b>7</b> > 6<!-- no end": "5 < 6 and 7 > 6",
    }
    for page, text in pages.items():
        assert html_text.page_text(page) == text, page


def test_page_text_stays_small_and_quick():
    wide = "<table><tr><td>" + "x" * 60_000 + "".join("<tr><td>a<td>b" for _ in range(5000)) + "</table>"
    assert len(html_text.page_text(wide)) < 3 * len(wide)
    begun = time.process_time()
    for part in ('<a "', "<a b='", "<!", "<title>", "<b></i>", "</ "):
        html_text.page_text(part * (400_000 // len(part)))
    assert time.process_time() - begun < 10


def test_archive_audit_finds_the_damage(spark, tmp_root):
    rows = [(f"http://example.com/{i}", None if i == 4 else f"<p>page é {i}</p>\r\n\r\nWARC/1.1") for i in range(60)]
    place = f"{tmp_root}/{uuid.uuid4().hex}"
    pages = spark.createDataFrame(rows, "url string, html string").coalesce(1)
    ours = warc_fixity.write_archive(pages, "url", "html", f"{place}/a")
    copy = pages.selectExpr("url", "CASE WHEN url LIKE '%/37' THEN replace(html, 'a', 'b') ELSE html END AS html")
    assert warc_fixity.read_records(spark, ours).count() == 60
    (found,) = warc_fixity.audit(spark, ours, warc_fixity.write_archive(copy, "url", "html", f"{place}/b")).collect()
    assert (found.number, found.damage) == (37, "changed")
    assert warc_fixity.audit(spark, ours, ours).count() == 0


def test_archive_audit_locates_damaged_headers_and_lost_records(spark, tmp_root):
    place = f"{tmp_root}/{uuid.uuid4().hex}"
    rows = [(i, f"http://example.com/{i}", f"<p>page {i:03}</p>") for i in range(300)]
    pages = spark.createDataFrame(rows, "id long, url string, html string").coalesce(1)
    record = warc_fixity.resource_record("url", "html")
    # Corrupted on purpose: a length, an ID, a first line and a page; one record is lost and one is new.
    damaged = F.expr(
        """CASE id WHEN 20 THEN replace(record, 'Length: 1', 'Length: 9') WHEN 40 THEN replace(record, 'urn:sha256:', 'urn:sha256:x')
        WHEN 60 THEN replace(record, 'WARC/1.1', 'WXRC/1.1') WHEN 80 THEN replace(record, 'page', 'pag')
        WHEN 120 THEN concat(record, '\\r\\n\\r\\n', replace(record, 'urn:sha256:', 'urn:sha256:new')) ELSE record END"""
    )
    ours = warc_fixity.write_records(pages, record, f"{place}/a")
    theirs = warc_fixity.write_records(pages.withColumn("record", record).where("id != 100"), damaged, f"{place}/b")
    found = sorted((r.number, r.damage) for r in warc_fixity.audit(spark, ours, theirs).collect())
    # The new record has its place in the copy, which lacks one record before it.
    assert found == [(20, "changed"), (40, "changed"), (60, "changed"), (80, "changed"), (100, "missing"), (120, "added")]


def test_archive_audit_reads_up_to_a_damaged_block(spark, tmp_root):
    place = f"{tmp_root}/{uuid.uuid4().hex}"
    rng = random.Random(8)
    rows = [(f"http://example.com/{i}", "".join(rng.choices("abcdefgh", k=3000))) for i in range(200)]
    pages = spark.createDataFrame(rows, "url string, html string").coalesce(1)
    ours, theirs = (warc_fixity.write_archive(pages, "url", "html", f"{place}/{name}") for name in "ab")
    (file,) = [f"{theirs}/{name}" for name in os.listdir(theirs) if name.startswith("part-")]
    with open(file, "r+b") as f:
        # Corrupted on purpose, past the middle of the file.
        f.seek(os.path.getsize(file) * 3 // 4)
        f.write(b"\xff" * 64)
    os.remove(f"{theirs}/.{os.path.basename(file)}.crc")
    found = sorted(r.number for r in warc_fixity.audit(spark, ours, theirs).collect())
    assert found and found[0] > 100


def test_repeated_strings(docs, texts):
    length = 60
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + length] for b in raw.values() for k in range(len(b) - length + 1))
    for r in repeated_spans.remove_repeats(docs, length).collect():
        data = raw[r.doc_id]
        gone = set()
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                gone.update(range(k, k + length))
        assert (r.n_bytes, r.n_removed) == (len(data), len(gone))
        assert r.n_spans == sum(k - 1 not in gone for k in gone)
        assert bytes(r.kept_bytes) == bytes(b for k, b in enumerate(data) if k not in gone)


def test_a_repeated_row_is_no_repeated_passage(spark):
    words = random.Random(5)
    one, two = (" ".join(str(words.random()) for _ in range(40)) for _ in range(2))
    rows = [(1, one), (1, one), (2, two), (3, "x " + two[:300])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = sorted((r.doc_id, r.n_removed) for r in repeated_spans.remove_repeats(docs, 200).collect())
    assert cut == [(1, 0), (1, 0), (2, 300), (3, 300)]
    assert sorted(len(r.text) for r in repeated_spans.without_repeats(docs, 200).collect()) == sorted([len(one)] * 2 + [len(two) - 300, 2])


def test_short_quotations_stay_in_every_script(spark):
    rng = random.Random(6)

    def words(letters, n):
        return " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))

    latin, russian = "abcdefghijklmnop", "абвгдежзийклмноп"
    # Made-up words; the quotations have 21 words, or 50.
    quotes = {0: words(russian, 21), 2: words(russian, 50), 4: words(latin, 50)}
    rows = [(i + k, f"{words(latin, 60)} {quote} {words(latin, 60)}") for i, quote in quotes.items() for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {i for i, text in rows if kept[i] == text} == {0, 1}
    assert all(quotes[i // 2 * 2] not in kept[i] for i in (2, 3, 4, 5))


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").encode().lower().decode())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_dedup.find_groups(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert sum(r.kept for r in rows) == len(set(group.values()))


def test_large_families_keep_every_link(spark, monkeypatch):
    # Made-up texts: copies of one text with more and more changed words, which chain far from it.
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 12)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(160):
        words = list(base)
        for at in range(rng.choice([1, 3, 6, 9, 12, 15, 40]) if i else 0):
            words[at * 13 % 200] = f"x{at}" if rng.random() < 0.9 else f"y{i}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(198)} for i, t in texts.items()}
    group = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    rows = near_dedup.find_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    far = [i for i in sets if group[i] == 0 and 100 * len(sets[0] & sets[i]) < 85 * len(sets[0] | sets[i])]
    assert far and len(set(group.values())) > 1


def test_empty_tables(spark, docs, tmp_root):
    none = docs.limit(0)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        packing.pack(packing.cut_pieces(none, tokenizer)),
        exact_dedup.keep_first(none, _index(spark, tmp_root)),
        line_quality.keep_clean(none),
        language_id.predict(none, language_id.fit(none)),
        near_dedup.keep_one(none),
        repeated_spans.without_repeats(none),
    ):
        assert result.count() == 0


def test_digest_is_sha256(docs):
    row = exact_dedup.digests(docs.where("doc_id = 3")).first()
    assert bytes(row.digest) == hashlib.sha256(b"one").digest()


def test_training_pieces_carry_their_tokens(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.training_pieces(docs.unionByName(docs.where("doc_id = 8")), file, window=256).collect()
    encode = packing.word_encoder(file)
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.token_ids) for r in pieces[:: 2 if i == 8 else 1]) == encode(text or "") + struct.pack("<I", 1)
        assert all(4 * r.length == len(r.token_ids) for r in pieces)


def test_packing_needs_hardly_more_sequences_than_serial_best_fit(spark):
    rng = random.Random(5)
    lengths = [min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(3000)]
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        left = (gaps.pop(at) if at < len(gaps) else 4096) - length
        bisect.insort(gaps, left)
    rows = [(i, 0, length) for i, length in enumerate(lengths)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long")).collect()
    assert len(placed) == len(rows) and len({r.sequence_id for r in placed}) <= 1.01 * len(gaps) + 1


def test_many_short_pieces_fill_a_gap_together(spark):
    # Made-up lengths: one long piece, and short ones that exactly fill what it leaves.
    rows = [(0, 0, 96)] + [(i, 0, 1) for i in range(1, 3001)] + [(i, 0, 10) for i in range(3001, 3101)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long")).collect()
    assert len(placed) == len(rows) and len({r["sequence_id"] for r in placed}) == 1
    ends = 0
    for row in sorted(placed, key=lambda r: r["offset"]):
        assert row["offset"] == ends
        ends += row["length"]
    assert ends == 4096
