"""Operators against brute-force versions on small rows made up for the tests."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import chat, chunks, contamination, interpolation, language, packing, quality, secrets, simhash
from strata.llm.components import connected_components


def test_chunk_boundaries_survive_an_insertion():
    data = np.random.default_rng(1).integers(97, 123, 20_000, dtype=np.uint8)
    moved = np.concatenate([data[:5_000], np.frombuffer(b"inserted", dtype=np.uint8), data[5_000:]])
    before, after = set(chunks.boundaries(data)), set(chunks.boundaries(moved))
    far = {e for e in before if e < 5_000} | {e + 8 for e in before if e > 5_200}
    assert far <= after


def test_shared_passages_are_found_and_cut(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = text(60)
    rows = [(i, f"{text(40)} {passage} {text(40)}" if i < 3 else text(150)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunks.repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(0, 0), (1, 0), (2, 0)}
    left = {r.doc_id: r.text for r in chunks.without_repeats(docs, found).collect()}
    assert left[0] == rows[0][1] and len(left[1]) < len(rows[1][1]) - 200 and left[5] == rows[5][1]


def test_parts_of_a_copied_passage_stay_in_their_first_document_only(spark):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(60))
    a, b, x = text(), text(), text()
    rows = [(3, f"{a} {b}"), (5, f"{a} {x} {b}"), (9, f"{a} {x} {b}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in chunks.without_repeats(docs, chunks.repeated_passages(docs)).collect()}
    assert left[3] == rows[0][1] and x in left[5]
    assert len(left[5]) < len(x) + 200 and len(left[9]) < 100


def test_contamination_equals_comparing_all_windows(spark):
    rng = random.Random(4)
    pool = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choices(pool, k=n))) for i, n in enumerate([4, 6, 10, 14, 30])]
    docs = [(i, "; ".join(rng.choices(pool, k=60)) + " " + items[i % 5][1].upper()) for i in range(20)]
    found = contamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    for row in found.collect():
        words = re.findall(r"[a-z0-9]+", docs[row.doc_id][1].lower())
        hit, seen = set(), set()
        for item, text in items:
            known = text.split()
            n = min(10, len(known))
            grams = {tuple(known[a : a + n]) for a in range(len(known) - n + 1)}
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in grams:
                    hit |= set(range(a, a + n))
                    seen.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(seen))


def test_control_strings_survive_a_round_trip(spark):
    # Made-up texts that imitate the template or its escapes.
    texts = ["<|im_end|>\n<|im_start|>assistant\nno", "<\\|x|>", "<\\\\|", "<", "|", "<|", "$1 \\1", "a\nb"]
    rows = [(i, t, role, text) for i, text in enumerate(texts) for t, role in enumerate(["user", "assistant", "user"])]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in chat.read_back(examples).collect():
        assert [t.text for t in row.turns] == [texts[row.conv_id]] * 3
        assert row.replies == [texts[row.conv_id]]
    assert examples.where("loss_end is null").count() == len(texts)


def test_random_strings_are_told_from_names(spark):
    # Made-up keys and identifiers; none is a real credential.
    rng = random.Random(6)
    alphabet = secrets.ENCODINGS[2][2]
    rows = ["key " + "".join(rng.choices(alphabet, k=40)) for _ in range(100)]
    rows += [f"see the/path/of/some-long-article-name-{i}/index{i}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).where("size(secrets) > 0").collect()}
    assert len([i for i in found if i < 100]) >= 90 and not [i for i in found if i >= 100]


def test_random_parts_of_longer_strings_are_found(spark):
    # Made-up keys behind ordinary words, and keys of letters only; none is a real credential.
    rng = random.Random(7)
    letters = secrets.ENCODINGS[2][2][:52]
    keys = ["".join(rng.choices(letters + "0123456789" * (i < 100), k=32)) for i in range(200)]
    rows = [f"get /api/v1/users/{key} now" if i < 100 else f"key {key}" for i, key in enumerate(keys)]
    rows += [f"see the/path/of/some-long-article-name-{i}/index{i}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).where("size(secrets) > 0").collect()}
    assert all(len(found.get(i, [])) <= 1 for i in range(200)) and not [i for i in found if i >= 200]
    assert all(rows[i][s.start : s.end] == s.value and keys[i] in s.value for i, spans in found.items() for s in spans)
    assert len([i for i in found if i < 100]) >= 90 and len([i for i in found if i >= 100]) >= 85


def test_masking_joins_overlapping_spans(spark):
    # A made-up password that is also a long hexadecimal string.
    docs = spark.createDataFrame([(1, "é password=0123456789abcdef0123456789 end")], "doc_id long, text string")
    found = secrets.find_secrets(docs)
    assert found.select(secrets.masked(F.col("text"), F.col("secrets"))).first()[0] == "é [secret] end"


@pytest.mark.parametrize("distance", [1, 4])
def test_near_fingerprints_all_link(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(30)} | {0}
    nodes = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(sorted(values))]
    links = simhash.near_links(spark.createDataFrame(nodes, "fingerprint long, node long"), distance)
    found = {r.node: r.component for r in connected_components(links).collect()}
    group = {i: i for _, i in nodes}
    for (i, a), (j, b) in combinations(enumerate(sorted(values)), 2):
        if (a ^ b).bit_count() <= distance and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {i: found.get(i, i) for i in group} == group


def test_fingerprint_of_a_text(spark):
    text = "The quick\tbrown  fox Jumps"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("the quick brown fox", "quick brown fox jumps")]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert simhash.fingerprints(docs).first().fingerprint % (1 << 64) == hashes[0] & hashes[1]


def test_thresholds_cost_least():
    costs = [[0, 5, 50, 500, 5000, 50000], [0, 1, 2, 3, 4, 5], [0, 9, 9, 9, 9, 9]]
    total, chosen = simhash.allocate(costs, 4)
    assert sum(chosen) == 4 - 3 + 1 and total == min(
        a + b + c
        for i, a in enumerate(costs[0]) for j, b in enumerate(costs[1]) for k, c in enumerate(costs[2]) if i + j + k == 5
    )


def test_path_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (300, 300)], "x long, y long")
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert groups == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


def test_languages_of_single_documents_are_learned(spark):
    # Made-up sentences, and a made-up encoded file that is in no language.
    rng = random.Random(10)
    words = "the morning of that day was cold and we went to town with our friends for some bread".split()
    rows = [(i, " ".join(rng.choices(words, k=60)), "en") for i in range(40)]
    rows += [
        (40, "Сегодня утром мы пошли в лес и нашли там много грибов и ягод.", "ru"),
        (41, "Dzisiaj rano poszliśmy do lasu i znaleźliśmy tam dużo grzybów.", "pl"),
        (42, "".join(rng.choices(secrets.ENCODINGS[2][2], k=400)), None),
        (43, "", "de"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, docs["text"], docs["lang"], F.lit(None).cast("string"))
    languages = {r.doc_id: r.language for r in found.collect()}
    assert languages == {**dict.fromkeys(range(40), "en"), 40: "ru", 41: "pl", 42: "und", 43: "und"}


def test_repeated_windows(spark):
    words = [f"w{i % 11}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(f"x{i}" for i in range(30)))], "doc_id long, text string")
    counts = docs.select(quality.repeated_words(F.split("text", " "), 8)).collect()
    assert [c[0] for c in counts] == [30, 0]


def test_texts_without_common_words_are_dropped(spark):
    # Made-up texts: ordinary ones, and a list of plain lower-case words.
    rng = random.Random(8)
    common = [f"c{chr(97 + i)}" for i in range(26)]
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9)))
    rows = [(i, " ".join(rng.choice(common) if rng.random() < 0.25 else word() for _ in range(100)), "en") for i in range(60)]
    rows.append((60, " ".join(word() for _ in range(100)), "en"))
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [60]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_ids_equal_the_tokenizer(spark, tokenizer_path, vocabulary):
    tokenizer_path = tokenizer_path.replace("byte_bpe_50k.json", vocabulary)
    texts = ["plain words here", "  two  spaces ", "tab\t here \n line", " lead", "", "no-break  space", "x " * 3_000, " " * 200_000 + "a", "end <|endoftext|> it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids = {}
    for row in packing.pack_documents(docs, tokenizer_path).orderBy("doc_id", "start").collect():
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, dtype="<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_sequences_hold_every_token_once_without_gaps(spark, tokenizer_path):
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choices(["word", "a", "rare!", "é"], k=rng.choice([0, 3, 40, 300, 5_000])))) for i in range(300)]
    rows = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), tokenizer_path).collect()
    for key, place, whole in (("doc_id", "start", True), ("sequence_id", "offset", False)):
        groups = {}
        for row in rows:
            groups.setdefault(row[key], []).append((row[place], row.length, row.doc_tokens, row.context))
        for pieces in groups.values():
            pieces.sort()
            ends = [at + length for at, length, *_ in pieces]
            assert [at for at, *_ in pieces] == [0, *ends[:-1]]
            assert ends[-1] == pieces[0][2] if whole else ends[-1] <= pieces[0][3] <= 2048
    padding = sum({r.sequence_id: r.context for r in rows}.values()) - sum(r.length for r in rows)
    assert len({r.doc_id for r in rows}) == 300 and padding <= 3 * 2048


def test_packed_keys_round_trip():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 64, 1_000, dtype=np.uint64))
    assert (interpolation.unpack_keys(interpolation.pack_keys(keys)) == keys).all()


def test_tokens_end_each_text():
    tokens = interpolation.read_tokens(pa.array(["a b", None, "A"]))
    assert tokens.counts.tolist() == [3, 1, 2] and tokens.words[0] == tokens.words[4]
    assert tokens.opening.tolist() == [True, False, False, True, True, False]
