"""Text operators on small made-up tables, against the tokeniser library and brute force."""

import itertools
import math
import os
import time
import zlib
from collections import Counter
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custodia.llm import chunk_codec, licenses, packing, page_text, pii, simhash, token_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts with odd white space, scripts, contractions and special strings.
TEXTS = [None, "", " ", "a  b", "it's  we'll 'll x 're", "ΑΣ ΟΔΟΣ İstanbul", "a\x1cb c", "<|endoftext|> hi<|endoftext|>there", "日本語 テキスト。" * 90,
         "x" * 5000, "  lead\n\n trail  \n", "12 345 6,7.8 (a), b.", "don't 'st it 's' ., ...,", "One two three four. " * 900, "One two three four. " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(3, "a  b", "en", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens long").repartition(3, "doc_id")


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, WORDS).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library_ids(WORDS, text))
        assert got[i] == (len((text or "").encode()), n, n > 2048)


def test_codec_equals_the_library_and_returns_the_text(docs):
    ids = docs.withColumn("ids", chunk_codec.encoded(docs, BYTES))
    for r in ids.withColumn("again", chunk_codec.decoded(docs, BYTES)).collect():
        assert memoryview(r.ids).cast("I").tolist() == library_ids(BYTES, r.text)
        assert r.again == (r.text or "")


def test_packing_places_each_token_once(docs):
    rows = packing.pack_documents(docs, WORDS).collect()
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
        by_document.setdefault(r.doc_id, []).append(r)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == list(itertools.accumulate([0, *[r.length for r in pieces[:-1]]]))
        assert sum(r.length for r in pieces) <= pieces[0].sequence_length <= 2048
    for i, text in enumerate(TEXTS):
        if i != 3:  # document 3 has a repeated row
            pieces = sorted(by_document[i], key=lambda r: r.start)
            ids = [x for r in pieces for x in memoryview(r.ids).cast("I").tolist()]
            assert ids == [*library_ids(WORDS, text), 1] and {r.doc_tokens for r in pieces} == {len(ids)}
    assert sum(r.length for r in by_document[3]) == 2 * (len(library_ids(WORDS, "a  b")) + 1)


def test_packing_balances_cost():
    lengths = [700, 1200, 90, 2048, 5000, 1, 1, 640, 333] * 20
    cost, sums = packing.Cost(), {}
    for s, _, _, _, n in packing.assign(lengths, 2048, packing.Cost()):
        sums.setdefault(s, []).append(n)
    sizes = packing.capacities(sum(lengths), 2048)
    assert sum(sizes) - sum(lengths) < packing.SHORTEST
    assert all(0 < sum(sums[s]) <= size for s, size in enumerate(sizes))
    assert max(sum(map(cost.of, sums[s])) for s in sums) <= cost.of(2048)


def test_packing_spreads_costly_documents():
    """Filling sequences one after another would put two long documents, which cost most, into half of them."""
    lengths = [1000] * 20 + [100] * 210
    long = Counter(s for s, _, _, _, n in packing.assign(lengths, 2048, packing.Cost()) if n > 500)
    assert sum(long.values()) >= 19 and max(long.values()) == 1


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(spark):
    base = [f"w{i % 97} v{i % 31}" for i in range(200)]
    texts = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 200, 9)] + TEXTS
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [slow_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_groups(table).collect()}
    assert got == {i: (p, r) for i, (p, r) in enumerate(zip(prints, root))}
    kept = simhash.first_of_each_group(table.unionByName(table))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_thresholds_cover_the_distance():
    cost, chosen = simhash.thresholds([[0, 9, 20], [0, 1, 2], [0, 50, 90]], 0 - 1 + 1)
    assert sum(chosen) == 0 and cost == 2 + 9


def test_surrogates_keep_identity_and_form(spark):
    # Made-up contact data.
    texts = ["Mail bob.12@mail3.example.com or +1 (275) 555-7228.", "Card 4337166598464399, ip 70.123.182.155, again bob.12@mail3.example.com",
             "Dr. Smith met Margaret Smith; version 3.0 in 2024", "password=e3b3ed3cc8548923d6", None, "", "Nothing here."]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    first = {r.doc_id: r.text for r in pii.replace_entities(table, "k").collect()}
    assert first == {r.doc_id: r.text for r in pii.replace_entities(table, "k").collect()}
    assert first[4] is None and first[5] == "" and first[6] == texts[6]
    mail = first[0].split()[1]
    assert mail != "bob.12@mail3.example.com" and "@" in mail and first[1].endswith(mail)
    assert first[0].split(" or ")[1].startswith("+1 (") and "555-7228" not in first[0]
    assert first[2].split()[1] == first[2].split()[4].rstrip(";") != "Smith" and first[2].endswith("version 3.0 in 2024")
    assert first[3].startswith("password=") and len(first[3]) == len(texts[3]) and first[3] != texts[3]


def test_surrogates_for_telephone_numbers_of_many_countries(spark):
    # Made-up telephone numbers.
    numbers = ["+49 30 1234567", "+33 1 23 45 67 89", "01 23 45 67 89", "+34 612 345 678", "612 345 678", "91 123 45 67", "030 1234567", "0171/1234567",
               "(089) 123456", "+442079460958", "(275) 555-7228", "+49 (0)30 1234567"]
    others = ["Born on 01-02-2024 12:30.", "Costs 1.612 345 or 0.5, in 2024 30 times."]
    texts = [f"Call {n}, please." for n in numbers] + others
    got = {r.doc_id: r.text for r in pii.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    for i, number in enumerate(numbers):
        digits = "".join(c for c in number if c.isdigit())
        assert digits[-6:] not in "".join(c for c in got[i] if c.isdigit()) and got[i].startswith("Call ") and len(got[i]) == len(texts[i]), number
    assert [got[len(numbers) + i] for i in range(len(others))] == others


def test_surrogates_for_common_names_and_lone_surnames(spark):
    # Made-up people.
    texts = ["John Smith met Anna Schmidt.", "Maria Garcia came.", "Dr. Miller spoke. Later Miller said that Millerton is far.", "The Miller sang."]
    got = {r.doc_id: r.text for r in pii.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    assert not any(name in " ".join([got[0], got[1]]) for name in ("John", "Smith", "Anna", "Schmidt", "Maria", "Garcia"))
    words = got[2].split()
    assert words[1] == words[4] != "Miller" and got[2].endswith("said that Millerton is far.") and got[3] == texts[3]


def test_addresses_without_letters_get_surrogates(spark, monkeypatch):
    # Made-up addresses.
    texts = ["Mail -@-.- or _@-.-", "Mail %@1.-"]
    got = {r.doc_id: r.text for r in pii.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    first, second = got[0].removeprefix("Mail ").split(" or ")
    assert first != second and not {first, second} & {"-@-.-", "_@-.-"} and got[1] != texts[1]
    monkeypatch.delenv("PII_KEY", raising=False)
    assert pii.secret_key() != pii.secret_key()


def test_surrogates_are_distinct(spark):
    values = spark.range(3000).select(F.concat(F.lit("10.0."), (F.col("id") / 250).cast("int"), F.lit("."), F.col("id") % 250).alias("value"))
    names = spark.createDataFrame([(a + b,) for a in "BCDFG" for b in "aeiou"], "value string")
    found = pii.surrogates(values.unionByName(names), "k").collect()
    assert len(found) == 3025 == len({r.surrogate for r in found})
    assert not {r.surrogate for r in found} & {r.value for r in found}


def plain_perplexity(trusted, text):
    """Interpolated modified Kneser-Ney, straight from its definition."""
    grams = [Counter(), Counter(), Counter()]
    for words in trusted:
        for k in range(3):
            grams[k].update(zip(*(words[i:] for i in range(k + 1))))
    for k in (0, 1):
        before = Counter(g[1:] for g in grams[k + 1])
        grams[k] = {g: before.get(g, 1) for g in grams[k]}

    def discounts(counts):
        n = [sum(c == k for c in counts.values()) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else None
        exact = [k - (k + 1) * y * n[k + 1] / n[k] if y is not None and n[k] else 0 for k in (1, 2, 3)]
        return [d if 0 < d < k else 0.5 for k, d in enumerate(exact, 1)]

    taken = [discounts(g) for g in grams]

    def p(gram):
        k = len(gram) - 1
        if k < 0:
            return 1 / (len(grams[0]) + 1)
        same = {g: n for g, n in grams[k].items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        d = {g: taken[k][min(n, 3) - 1] for g, n in same.items()}
        return (same.get(gram, 0) - d.get(gram, 0) + sum(d.values()) * p(gram[1:])) / sum(same.values())

    return math.exp(-sum(math.log(p(tuple(text[max(0, i - 2):i + 1]))) for i in range(len(text))) / len(text))


def test_licence_scan_finds_changed_and_wrapped_notices(spark):
    mit = licenses.TEMPLATES[4][1].replace("sublicense", "relicense")
    texts = [f"Words before.\n\n{mit}\n\nWords after.", "x\nlicensed under cc by-nc 4.0\ny", "All rights were reserved for dinner.", None, ""]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[x.license for x in r.licenses] for r in sorted(got)] == [["MIT"], ["CC-BY-NC-4.0"], [], [], []]


def test_licence_scan_finds_notices_anywhere():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    mit = licenses.TEMPLATES[4][1].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    long = "Other words stand here. " * 100
    assert [x["license"] for x in scanner.scan(f"{long}\n\n{mit}\n\n{long}")] == ["MIT"]
    assert [x["license"] for x in scanner.scan("Copyright 2021 Example Authors. Licensed under the MIT License.")] == ["MIT"]
    assert [x["license"] for x in scanner.scan("This work is licensed under the GNU General Public License, version 2. " + long)] == ["GPL-2.0"]
    for name, text in licenses.TEMPLATES:
        assert name in [x["license"] for x in scanner.scan(f"{long}\n{text}\n{long}")]


@pytest.mark.parametrize("text, names", [
    ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ["CC-BY-NC-4.0"]),
    ("This work is licensed under the GNU General Public License, version 1", ["GPL-1.0"]),
    ("Licensed under the Apache License, Version 1.1", []),
    ("Licensed under the BSD 4-Clause License", []),
    ("Licensed under the MIT License. 2 apples", ["MIT"]),
    ("""This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
     the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""", ["GPL-3.0"])])
def test_licence_scan_tells_like_names_apart(text, names):
    assert [x["license"] for x in licenses.Scanner(licenses.TEMPLATES, 0.8).scan(text)] == names


def test_licence_passages_equal_brute_force():
    random, scanner = Random(5), licenses.Scanner([("x", " ".join(f"w{i % 23} v{i % 7}" for i in range(40)))], 0.8)
    _, pairs, size, _ = scanner.templates[0]
    for _ in range(60):
        words = [w for _ in range(2) for w in ["o"] * random.randrange(9) + [
            w if random.random() > 0.06 else "o" for i in range(random.randrange(25, 40)) for w in (f"w{i % 23}", f"v{i % 7}")]]
        places = list(enumerate(zip(words, words[1:])))
        best = max(2 * sum((Counter(p for _, p in places[a:b]) & pairs).values()) / (b - a + size) for a in range(len(places)) for b in range(a + 1, len(places) + 1))
        found = [dice for dice, *_ in scanner.passages([hit for hit in places if hit[1] in pairs], pairs, size)]
        assert max(found, default=0) == pytest.approx(best if best >= 0.8 else 0, rel=licenses.CLOSE)


def test_page_text_keeps_articles_in_marked_wrappers():
    article = "<h1>Head</h1><p>One two, three. Four, five.</p><p>Six, seven. Eight, nine.</p>"
    for start in ("<body class='has-sidebar'>", "<body class='menu'>", "<div class='content no-ads'>", "<form id=page>", "<div class='social'>"):
        page = f"<html>{start}<nav>Home</nav><div>{article}</div><div class='site-footer'>Legal</div>"
        assert page_text.main_text(page) == "Head\nOne two, three. Four, five.\nSix, seven. Eight, nine."


def test_page_text_keeps_the_article_only():
    page = ("<html><title>T</title><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy, now. Cheap, good!</div><article><h1>Head &amp; line</h1>"
            "<p><b>One<br>two, three.<p>Four,\n five. Six.</p></article><div id=comments><p>Nice, thanks. Really, it is!</p></div><footer>&copy; x</footer>")
    assert page_text.main_text(page) == "Head & line\nOne two, three.\nFour, five. Six."
    assert page_text.main_text(None) == page_text.main_text("<nav>x</nav>") == ""


def test_page_text_keeps_paragraphs_whatever_their_class():
    article = ('<h1 class="headline banner-title">Head</h1><p class="market-share">One two, three. Four, five.</p><p class="a" b">Third, one. Two.</p>'
               '<p class="comment-policy">Six, seven. Eight, nine.</p><p class="menu-of-the-day">Soup, bread.</p>')
    extra = '<div class="comments"><p>Nice, thanks. Really, it is!</p></div><div class=ad>Buy, now.</div>'
    for tag in ("article", "div"):
        page = f"<html><body><nav>Home</nav><{tag}>{article}{extra}</{tag}><footer>x</footer>"
        assert page_text.main_text(page) == "Head\nOne two, three. Four, five.\nThird, one. Two.\nSix, seven. Eight, nine.\nSoup, bread."


@pytest.mark.parametrize("junk", ['<a b="', "<a b='\">", '<a b="x" ', "<svg>", "<title ", "<!-- ", "</script ", "='\"<a >"])
def test_page_text_reads_each_part_once(junk):
    # Deliberately broken markup: reading it again from every tag would take minutes.
    page = "<article><p>One two, three. Four, five.</p></article>" + junk * 50_000
    start = time.process_time()
    assert page_text.main_text(page).startswith("One two, three. Four, five.")
    assert time.process_time() - start < 10


def test_packed_checksums(spark):
    rows = packing.pack_documents(spark.createDataFrame([(1, "hello")], "doc_id long, text string"), WORDS)
    r = rows.withColumn("crc", F.crc32("ids")).first()
    assert r.crc == zlib.crc32(r.ids)
