"""Corpus operators against plain versions that compare everything with everything.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from lakestrata.llm import (
    bpe,
    contamination,
    exact_copies,
    language,
    near_copies,
    page_text,
    repeated_bytes,
    repeated_words,
    token_files,
    toxicity,
)

SCHEMA = "doc_id long, text string, id string, doc string, anchors string"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, odd and missing texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeilnorstuéß", k=rng.randint(1, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = sentence(45), sentence(300)
    texts: list[str | None] = [None, "", " \n\t ", "one", "Two  Words", "=" * 700, "a<|endoftext|> b"]
    for k in range(12):
        changed = base.split()
        changed[rng.randrange(300)] = "new"
        texts += [sentence(40) + " " + passage + "\n" + sentence(rng.randint(0, 30)), " ".join(changed), base.replace(" ", "  ", k)]
    texts += [passage, passage + " " + passage, sentence(4000)]
    rng.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last three columns have names that the operators also use inside.
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row[0]: tuple(row) for row in df.collect()}


def test_encoding_equals_the_tokenizers_library_and_decodes_back(docs, texts):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    found = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs)).collect()}
    for i, text in texts:
        assert found[i]["token_ids"] == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i]["decoded"] == (text or "")
        assert found[i]["id"] == "x"


@pytest.mark.parametrize("encoder", ["batched merges", "library"])
def test_texts_of_odd_characters_encode_as_the_tokenizers_library_does(encoder):
    path = bpe.vocabulary_path()
    own = bpe.codec(path) if encoder == "batched merges" else token_files.library_codec(path)
    rng = random.Random(3)
    letters = ["a", "B", "é", "1", "²", " ", "  ", "\n", "\n\n", "\t", "'", "'s", "'ll", ".", "!?", "<|endoftext|>", "<|", "\xa0", "中", "🙂", "\u0301", "\0", "_"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(20_000)] + ["a \0  x", "x"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in own.encode(texts)] == [text.ids for text in expected]


@pytest.mark.parametrize("encoder", ["batched merges", "library"])
def test_cached_parts_are_bounded_by_bytes(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 1 << 20)
    own = (bpe.BytePairCodec if encoder == "batched merges" else token_files.LibraryCodec)(bpe.vocabulary_path())
    rng = random.Random(6)
    held = []
    for _ in range(12):  # long texts without a space are one part each
        own.encode(["".join(rng.choices("中文字母表", k=2_000)) for _ in range(20)])
        held.append(sum(len(key) + len(ids) for key, ids in own.cache.items()))
    assert max(held) < 2 << 20


def test_merging_handles_runs_of_one_letter_and_no_words():
    codec = bpe.codec(bpe.vocabulary_path())
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    for n in range(1, 40):
        assert codec.encode(["a" * n])[0].tolist() == tokenizer.encode("a" * n).ids
    assert codec.merge_words([]) == []


def test_exact_copies(docs, texts):
    squeezed = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in texts}
    groups = defaultdict(list)
    for i, text in texts:
        groups[squeezed[i]].append((-len(text or ""), i))
    found = by_id(exact_copies.exact_copies(docs))
    for i, _ in texts:
        group = groups[squeezed[i]]
        keep = min(group)[1]
        assert found[i] == (i, keep, len(group), keep == i, hashlib.sha256(squeezed[i].encode()).hexdigest())
    kept = exact_copies.drop_exact_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(group)[1] for group in groups.values())


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, texts):
    prints = {i: plain_fingerprint(text or "") for i, text in texts}
    lowest = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            lowest[i] = min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = by_id(near_copies.near_copy_groups(docs))
    assert {i: (row[1] % (1 << 64), row[2]) for i, row in found.items()} == {i: (prints[i], lowest[i]) for i in prints}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(lowest.values())


@pytest.mark.parametrize("at_once", [3_000_000, 5_000])
def test_all_fingerprints_within_the_distance_meet(monkeypatch, at_once):
    monkeypatch.setattr(near_copies, "VARIANTS_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 64, 20, np.uint64).repeat(4)
    for _ in range(4):  # up to four changed bits, often the same ones
        values[1::2] ^= np.uint64(1) << rng.integers(0, 64, len(values) // 2, np.uint64)
    values = np.unique(values)
    errors = near_copies.folded_errors(6, 2)
    pairs = [near_copies.meeting(values, folded, 6, errors, 2) for folded in range(64)]
    roots = near_copies.roots_of(len(values), *map(np.concatenate, zip(*pairs)))
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    assert (roots == near_copies.roots_of(len(values), *np.nonzero(close))).all()


def test_contamination(spark, docs, texts):
    rows = [(k, " ".join((text or "").split()[5:30])) for k, (_, text) in enumerate(texts) if k % 4 == 0]
    rows += [(90, "one"), (91, "TWO words"), (92, None), (93, "!?"), (None, "one")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    patterns = defaultdict(set)
    for item, text in rows:
        own = words(text)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if size and item is not None else 0):
            patterns[tuple(own[k : k + size])].add(str(item))
    expected = {}
    for i, text in texts:
        own, hit, items = words(text), set(), set()
        for size in {len(p) for p in patterns}:
            for k in range(len(own) - size + 1):
                if found := patterns.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        expected[i] = (i, len(own), len(hit), sorted(items))
    assert by_id(contamination.find_contamination(docs, benchmark)) == expected
    assert by_id(contamination.find_contamination(docs, benchmark, block_bytes=600)) == expected
    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, n, hit, _ in expected.values() if not hit or 20 * hit < n}


def test_repeated_words(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        kept = [word for word, stays in zip(words, keep) if stays]
        expected[i] = (i, len(words), len(words) - len(kept), " ".join(kept))
    assert by_id(repeated_words.remove_repeated_words(docs)) == expected
    # Rows that repeat an id are one document, so nothing more is removed.
    assert by_id(repeated_words.remove_repeated_words(docs.unionByName(docs))) == expected


def test_long_words_of_a_regular_pattern_are_told_apart(spark):
    # Made up so that sums of powers modulo 2**64 are equal: the letters follow the parity of the place's bits.
    parity = [bin(i).count("1") % 2 for i in range(2048)]
    pair = ["".join("ab"[bit ^ turned] for bit in parity) for turned in (0, 1)]
    rest = " ".join(f"w{i}" for i in range(19))
    rows = spark.createDataFrame([(i, f"{word} {rest}") for i, word in enumerate([*pair, pair[0]])], "doc_id long, text string")
    found = by_id(repeated_words.remove_repeated_words(rows))
    assert [found[i][2] for i in range(3)] == [0, 0, 20]


def test_anchors_do_not_depend_on_what_lies_around():
    rng = random.Random(9)
    passages = [bytes(rng.choices(b"ab", k=200)) for _ in range(40)] + [b"a" * 200, b"ab" * 100]
    for passage in passages:
        chosen = set()
        for before in (0, 1, 57, 3000):
            text = repeated_bytes.TextBytes([bytes(rng.choices(b"abc", k=before)), passage, b"x" * before])
            starts, at, hashes = text.choices(200)
            own = np.flatnonzero(starts == before)[0]
            chosen.add((int(at[own]) - before, int(hashes[own])))
        assert len(chosen) == 1


def test_repeated_bytes(docs, texts):
    contents = {i: (text or "").encode() for i, text in texts}
    counts = Counter(x[k : k + 200] for x in contents.values() for k in range(len(x) - 199))
    expected = {}
    for i, content in contents.items():
        keep = bytearray(b"k" * len(content))
        for k in range(len(content) - 199):
            if counts[content[k : k + 200]] > 1:
                keep[k : k + 200] = b"r" * 200
        spans = len(re.findall(b"r+", bytes(keep)))
        expected[i] = (i, len(content), keep.count(b"r"), spans, bytes(c for c, flag in zip(content, keep) if flag == ord("k")))
    found = by_id(repeated_bytes.remove_repeated_bytes(docs))
    assert {i: (*row[:4], bytes(row[4])) for i, row in found.items()} == expected


def test_a_passage_of_many_texts_does_not_gather_in_one_task(spark):
    rng = random.Random(8)
    letters = lambda n: bytes(rng.choices(b"abcdefgh ", k=n))
    passage = letters(450)
    contents = {i: letters(rng.randint(0, 300)) + passage + letters(rng.randint(0, 300)) for i in range(repeated_bytes.CROWD + 50)}
    rows = spark.createDataFrame([(i, x.decode()) for i, x in contents.items()], "doc long, text string").repartition(3)
    anchors = repeated_bytes._repeated_anchors(repeated_words.anchor_rows(rows, 200, repeated_bytes.TextBytes))
    pieces = repeated_bytes._piece_rows(rows.join(anchors, "doc"), 200).select("anchor", "part", "piece").distinct().collect()
    assert max(Counter(row["anchor"] for row in pieces).values()) > repeated_bytes.CROWD
    assert max(Counter((row["anchor"], row["part"]) for row in pieces).values()) <= repeated_bytes.CROWD

    counts = Counter(x[k : k + 200] for x in contents.values() for k in range(len(x) - 199))
    found = by_id(repeated_bytes.remove_repeated_bytes(rows.withColumnRenamed("doc", "doc_id")))
    for i, x in contents.items():
        covered = {k + j for k in range(len(x) - 199) if counts[x[k : k + 200]] > 1 for j in range(200)}
        assert bytes(found[i][4]) == bytes(c for k, c in enumerate(x) if k not in covered)


def test_merged_transforms_find_repeats_over_many_shards(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SHARD", 100)
    rng = random.Random(2)
    pieces = list({bytes(rng.choices(b"ab", k=rng.randint(16, 60))) for _ in range(60)})
    again = repeated_bytes.repeated_starts(pieces, 16)
    counts = Counter(p[k : k + 16] for p in pieces for k in range(len(p) - 15))
    assert again.tolist() == [len(p) - k >= 16 and counts[p[k : k + 16]] > 1 for p in pieces for k in range(len(p))]


def test_token_files_return_what_was_encoded(spark, docs, texts, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "DOCS_PER_SHARD", 10)
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(docs, path)
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts}
    found = by_id(token_files.read_token_files(spark, path, lambda x: (x.tolist(),), "ids array<long>"))
    before = 0
    for i in sorted(ids):
        assert found[i] == (i, before, len(ids[i]), ids[i])
        before += len(ids[i])
    some = [texts[3][0], texts[9][0]]
    assert token_files.find_tokens(spark, path, [*some, 2, 10**9]) == {i: ids[i] for i in some}


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    slots = token_files.PerfectHash.build(keys).slots(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))


def test_languages(spark, docs):
    rng = random.Random(4)
    kinds = {"aa": ["lomi", "sato", "reku", "nami"], "bb": ["gruz", "plent", "skorf", "drim"]}
    text = lambda lang, n: "".join(rng.choices(kinds[lang], k=2)) + " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(n))
    learned = spark.createDataFrame([(lang, text(lang, 80)) for lang in kinds for _ in range(20)] + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language.learn_languages(learned)
    tests = [(k, text(lang, n), lang) for k, (lang, n) in enumerate((lang, n) for lang in kinds for n in (1, 5, 900))]
    rows = [(k, x) for k, x, _ in tests] + [(100, None), (101, "12 !?")]
    found = by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [found[k][1] for k, _, _ in tests] == [lang for _, _, lang in tests]
    assert all(0 <= row[2] <= 1 for row in found.values())
    assert found[100][1:] == found[101][1:] == ("und", 0.0)
    assert language.keep_identified(docs, model).columns == docs.columns


def test_a_language_of_few_texts_with_many_copies_is_learned(spark):
    many = spark.range(9000).selectExpr("concat('gruz plent skorf drim ', id % 3) AS text", "'bb' AS lang")
    others = spark.range(300).selectExpr("concat('lomi sato reku nami ', id) AS text", "'aa' AS lang")
    model = language.learn_languages(many.unionByName(others))
    assert model.predict(["skorf drim gruz plent", "reku nami lomi sato"])[0] == ["bb", "aa"]


def test_languages_of_thousands_of_letters_differ_in_their_rare_ones():
    rng = random.Random(6)
    samples = {lang: "".join(chr(first + rng.randrange(1500)) for _ in range(6000)) for lang, first in (("aa", 0x4E00), ("bb", 0x6000))}
    tests = [(lang, text[k : k + 6]) for lang, text in samples.items() for k in range(0, 3000, 50)]
    model = language.LanguageModel(samples)
    assert model.predict([text for _, text in tests])[0] == [lang for lang, _ in tests]
    # Letters that no sample has match nothing: each is a phrase of its own.
    costs, n_letters = model.phrases(["\u0431\u0434\u0436" * 5, "", samples["aa"][:300]])
    assert n_letters.tolist() == [15, 0, 300]
    assert costs[0].min() >= 15 * 12


def test_suffix_automaton_cuts_longest_phrases():
    sample, text = "abracadabra", "cadabrabracab"
    model = language.LanguageModel({"x": sample})
    phrases, rest = 0, text
    while rest:
        size = max(k for k in range(1, len(rest) + 1) if k == 1 or rest[:k] in sample)
        phrases, rest = phrases + 1, rest[size:]
    assert round(model.phrases([text])[0][0, 0] / np.log2(len(sample))) == phrases


def test_toxicity(spark):
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(30))
    # "zonkhead" stands for an insult; "the zonkhead" is harmless here.
    texts = [(k, f"{plain()} {'my zonkhead' if k % 5 == 0 else 'the zonkhead' if k % 5 == 1 and k > 285 else ''} {plain()}", int(k % 5 == 0)) for k in range(300)]
    docs = spark.createDataFrame([x[:2] for x in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in texts], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    tests = [(1, plain() + " z0nkhеad"), (2, plain()), (3, None), (4, ""), (5, plain() + " the zonkhead x")]
    found = by_id(toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), lexicon))
    assert found[1][1] >= toxicity.CUT
    assert [found[k][1] for k in (2, 3, 4, 5)] == [0.0] * 4


PROSE = "The house of the baker is on the hill and the road to it is long, but it was worth the way for all of us."


def test_page_text():
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">{PROSE}</div><article><h1>Head&amp;line</h1><p>{PROSE}<p>Short<br>one.</p>
      <aside>{PROSE}</aside><script>var t = "</p>";</script></article>
      <section id="comments"><p>{PROSE}</p></section><footer>&copy; us</footer>"""
    assert page_text.main_text(page) == f"Head&line {PROSE} Short one."
    # Without an article element short blocks follow their neighbours.
    loose = f"<ul><li><a href=x>One</a></li><li><a href=y>Two</a></li></ul><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p>"
    assert page_text.main_text(loose) == f"{PROSE} Yes. {PROSE}"
    assert page_text.main_text("") == ""


def test_pages_without_article_element_or_known_stop_words_keep_their_text():
    around = "<body><nav><a href='/'>Start</a> Menu</nav><div><a href='/a'>Nowe wpisy</a></div>{}<footer>Kontakt</footer></body>"
    long = "Wczoraj nad jeziorem widzieliśmy trzy żurawie, które wracały z południa. " * 4
    assert page_text.main_text(around.format(f"<p>{long}</p>")) == long.strip()
    short = ["Żurawie wróciły.", "Jest ich trzy.", "Jutro idziemy znowu."]
    paragraphs = "".join(f"<p>{text}</p>" for text in short)
    assert page_text.main_text(around.format(paragraphs)) == " ".join(short)
    assert page_text.main_text(around.format(f"<p>{long}</p>{paragraphs}")) == " ".join([long.strip(), *short])


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='layout sidebar-right'><article><p>{}</p></article><div class='sidebar'><p>{}</p></div></div>",
        "<html class='has-sidebar'><body><article><p>{}</p></article><aside>{}</aside>",
        "<article class='post category-social'><p>{}</p></article><footer>{}</footer>",
        "<article data-id='search-7' title='id=menu'><p>{}</p></article><div id=menu>{}</div>",
        "<form action='/'><nav>{1}</nav><div><article><p>{0}</p></article></div></form>",
        "<form><div class=layout-sidebar><p>{}</p></div></form><footer>{}</footer>",
        "<article><p>{}</p></article><section class='related'><article><p>{}</p></article></section>",
        "<article><p>{0}</p><section class=comments><article><p>{1} {1} {1}</p></article></section></article>",
    ],
)
def test_wrappers_with_telling_names_do_not_hide_the_article(page):
    assert page_text.main_text(page.format(PROSE + " " + PROSE, PROSE)) == PROSE + " " + PROSE


def test_links_stray_signs_and_odd_quotes_inside_an_article():
    page = f"<article><p>{PROSE}</p><p><a href=x>The whole report</a></p><ul><li><a href=y>Share</a></li></ul>{{}}</article>"
    text = f"{PROSE} The whole report"
    assert page_text.main_text(page.format("")) == text
    assert page_text.main_text(page.format("<p>if a <b and c < d</p><p>or not</p>")) == f"{text} if a <b and c < d or not"
    odd = """<p class="x"">one</p><p title='it's'>two</p><p class="y>three</p><p title="a > b">four</p>"""
    assert page_text.main_text(page.format(odd)) == f"{text} one two three four"


def test_page_table(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, f"<p>{PROSE}", None)], "page_id long, html string, text string")
    assert by_id(page_text.extract_main_text(pages)) == {1: (1, ""), 2: (2, ""), 3: (3, PROSE)}


def test_empty_tables(spark, no_docs, scratch_dir):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    token_files.write_token_files(no_docs, f"{scratch_dir}/none")
    frames = [
        bpe.decode(bpe.encode(no_docs)),
        exact_copies.exact_copies(no_docs),
        exact_copies.drop_exact_copies(no_docs),
        near_copies.near_copy_groups(no_docs),
        contamination.find_contamination(no_docs, benchmark),
        repeated_words.remove_repeated_words(no_docs),
        repeated_bytes.remove_repeated_bytes(no_docs),
        language.identify_languages(no_docs, language.learn_languages(no_docs.withColumnRenamed("id", "lang"))),
        toxicity.score_toxicity(no_docs, toxicity.learn_lexicon(no_docs, labels)),
        token_files.read_token_files(spark, f"{scratch_dir}/none", lambda x: (len(x),), "n long"),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)
