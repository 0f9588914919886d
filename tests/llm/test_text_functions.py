"""Plain-Python parts of the corpus operators, against other implementations of the same thing."""

import os
import random
import re

import numpy as np
import pytest

from riskbars.llm import bpe, language, mixing, neighbours, quality, secret_scan, simhash, toxicity


@pytest.fixture(scope="module")
def codec():
    return bpe.read_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_bpe_equals_the_tokenizers_library(codec):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    alphabet = "abcdeeeéthTHE  \n\t\r.,'s09$漢字🙂\x1c\x85 ​\0ß"
    texts = ["", " ", "<|endoftext|>", "a<|endoftext|> b", "it's they'll", "x" * 5000, "ab" * 3000 + "é" * 400]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(400)]
    for text, ids in zip(texts, codec.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text[:40]
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_gray_index_finds_all_near_pairs():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 3), dtype=np.uint64)
    codes = np.unique(centre[rng.integers(0, 6, 600)] ^ np.bitwise_xor.reduce(flips, axis=1))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {(int(a), int(b)) for x, y in simhash.GrayIndex(np.zeros(len(codes), int), codes).links(4) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
                     if int(codes[i] ^ codes[j]).bit_count() <= 4}


def test_gray_rank_inverts_the_gray_code():
    ranks = np.arange(1000, dtype=np.uint64)
    assert (simhash.gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


def test_block_max_search_equals_brute_force():
    rng = np.random.default_rng(2)
    dense = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    dense[0] = 0
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    vectors = [(np.flatnonzero(v), v[v > 0]) for v in dense]
    index = toxicity.BlockMaxIndex(vectors, 12)
    for q in range(1, 300, 7):
        rows, scores = index.nearest(*vectors[q], 10, but=q)
        exact = (dense @ dense[q]).round(12)
        exact[q] = 0
        order = np.lexsort((np.arange(300), -exact))[:10]
        assert rows.tolist() == order[exact[order] > 0].tolist()
        assert np.allclose(scores, exact[rows])


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    predicted = quality.AdditiveModel(x[:3000], y[:3000]).predict(x[3000:])
    assert ((predicted > 0.5) == y[3000:]).mean() > 0.95


def test_language_of_texts_without_letters_is_undetermined():
    ranked = {"xx": language.ngrams("abc abd")[0], "yy": language.ngrams("uvw uvx")[0]}
    profiles = language.Profiles(ranked, 50)
    assert [profiles.predict(t)[0] for t in (None, "", "12 ?!", "ab abc", "uv")] == ["und", "und", "und", "xx", "yy"]
    assert language.Profiles({}, 50).predict("abc") == ("und", 0.0)


def test_every_source_gives_its_target():
    rng = np.random.default_rng(4)
    for size in (1, 5, 64, 65, 1000):
        for target in {0, 1, size // 2, size, size + 1, 2 * size - 1, 2 * size}:
            plan = mixing.plan_source(size, target, 64, rng)
            taken = np.zeros(size, int)
            for turn in range(plan.slots):
                step, shift = plan.steps[turn // plan.blocks], plan.shifts[turn // plan.blocks]
                start = (step * (turn % plan.blocks) + shift) % plan.blocks * 64
                taken[start:start + (plan.cut if turn == plan.slots - 1 else 64)] += 1
            assert taken.sum() == target and taken.max() <= 2


def test_shards_take_every_slot_once():
    slots, shards = np.array([700_000, 0, 41, 1_400_003]), 2051
    dealt = [d for first in range(0, shards, mixing.SHARDS_TOGETHER) for d in mixing.draw_shards(first, shards, slots, 5)]
    sizes = np.bincount([d[0] for d in dealt], [d[3] for d in dealt])
    assert len(sizes) == shards and sizes.max() - sizes.min() <= 3
    for source, total in enumerate(slots):
        runs = [(first, n) for _, i, first, n in dealt if i == source]
        assert [first for first, _ in runs] == [0, *np.cumsum([n for _, n in runs])[:-1]][:len(runs)]
        assert sum(n for _, n in runs) == total


def test_excess_is_shared_again_by_weight():
    assert mixing.share_out([10, 100, 100], [3, 1, 2], 150, 2) == pytest.approx([20, 130 / 3, 260 / 3])
    assert mixing.share_out([], [], 0, 2) == []


def test_literals_are_followed_to_sensitive_names():
    # Made-up credentials in made-up code.
    text = 'base = "Zx81-kQ7v_Lm2"\nmode = "production"\nalias = base\nclient(db_pwd=alias, mode=mode)\nnote: nothing here'
    found = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [("literal", "Zx81-kQ7v_Lm2")]


def test_long_literals_are_found_whole():
    # Made-up keys.
    key = "".join(random.Random(7).choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz+/", k=6000))
    for text in (f'private_key = "{key}"', f"auth = '{key}'", f"private_key=9{key}\nmode: x"):
        found = secret_scan.find_secrets(text)
        assert [k for k, _, _ in found] == ["literal"]
        assert text[slice(*found[0][1:])].removeprefix("9") == key


def test_bare_configuration_values_are_literals():
    # Made-up credentials in made-up settings.
    text = ("db_pwd=Xk29fjQ8sLm2\r\npassphrase: hT5wRz8Kp  # rotated\nmode: production\nexport ACCESS_KEY=Qm4Zt7Lx9\n"
            "auth_key = load_key\nload_key = open(path)\nconnect(pwd=given_value, mode=mode)\ncredentials=bV6n.Yc3_Jd")
    found = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("literal", v) for v in ("Xk29fjQ8sLm2", "hT5wRz8Kp", "Qm4Zt7Lx9", "bV6n.Yc3_Jd")]


def test_literals_under_plain_spans_are_left_out():
    # Made-up keys.
    text = 'auth_key = "AKIA' + "B2" * 8 + '"\nauth_key = "pQ9-xV3_rT7z"\napi_key = "k8Jd-22xLq"'
    found = secret_scan.find_secrets(text)
    assert [k for k, _, _ in found] == ["access", "literal", "assign"]
    assert text[slice(*found[1][1:])] == "pQ9-xV3_rT7z"


def test_plain_patterns_keep_their_spans():
    # Made-up keys.
    text = "ſecret: nothing; PASSWORD = 'abc123'; token=abc; AKIA" + "A1" * 8 + " " + "0f" * 12
    assert [(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)] == [
        ("assign", "PASSWORD = 'abc123"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]
    assert secret_scan.find_secrets(None) == []


def test_tree_visits_every_leaf_once():
    x = np.random.default_rng(6).normal(size=(500, 4))
    tree = neighbours.KMeansTree(x, 20)
    assert sorted(tree.visit(x[0])) == list(range(tree.leaves))
    assert set(tree.assign(x)) == set(range(tree.leaves))


def test_cut_parts_join_to_the_text():
    text = "  one two\n three  four "
    parts = mixing._cut(text, [0, 1, 3], [1, 2, 1])
    assert "".join(parts) == text
    assert [len(re.findall(r"\S+", p)) for p in parts] == [1, 2, 1]


def test_secrets_in_all_forms_of_assignment():
    # Made-up credentials.
    secret = "Xk29fjQ8sLm2"
    forms = [f'db_pwd: str = "{secret}"', f'db_pwd: Optional[str] = "{secret}"', f'conf["a"]["db_pwd"] = "{secret}"',
             f"{'long_' * 40}pwd = '{secret}'", f'db_pwd{" " * 50}={" " * 50}"{secret}"',
             f'connect(FIRST)\ndb_pwd = FIRST\nFIRST = SECOND\nSECOND = "{secret}"']
    for text in forms:
        assert [(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)] == [("literal", secret)], text
    quoted, phrase = r'db_pwd = "Xk29\"fjQ8sLm2"', 'passphrase = "correct horse battery staple"'
    assert [quoted[a:b] for _, a, b in secret_scan.find_secrets(quoted)] == [r'Xk29\"fjQ8sLm2']
    assert [phrase[a:b] for _, a, b in secret_scan.find_secrets(phrase)] == ["correct horse battery staple"]
    assert secret_scan.find_secrets('db_pwd = "some plain words here"\nauth = x\nx = y\ny = x') == []


def test_plain_spans_are_those_of_the_patterns():
    """Whatever else is found, on random texts of made-up assignments."""
    rng = random.Random(8)
    parts = ["password", "Token", "api_key", "secret", " ", "=", ":", '"', "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "xYz9", "\n", "é", "."]
    patterns = {"assign": r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        expected = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if len(m[m.re.groups]) >= least[kind]]
        found = [s for s in secret_scan.find_secrets(text) if s[0] != "literal"]
        assert found == sorted(expected, key=lambda s: (s[1], list(patterns).index(s[0])))


def test_nearest_examples_equal_brute_force_over_rare_terms():
    """Terms in few examples are found through their postings, and remembered words weigh as new ones do."""
    rng = random.Random(9)
    words = [f"{a}{b}{c}word" for a in "bcdfg" for b in "aeiou" for c in "klmnprst"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 9)) + ["common"] * (i % 3)) for i in range(400)]
    number = {t: i for i, t in enumerate(sorted({t for text in texts for t in toxicity.terms(text)}))}
    weigh = toxicity.TermWeights(number, np.ones(len(number)), 2.0)
    vectors = weigh(texts)
    dense = np.zeros((400, len(number)))
    for row, (at, weights) in zip(dense, vectors):
        row[at] = weights
    assert np.allclose(np.linalg.norm(dense, axis=1), 1)
    for text, (at, weights) in zip(texts, vectors):
        again = toxicity.TermWeights(number, np.ones(len(number)), 2.0)([text])[0]
        assert (again[0] == at).all() and np.allclose(again[1], weights)
    index = toxicity.BlockMaxIndex(vectors, len(number))
    assert len(index.rows) > 1000
    for q, (rows, scores) in enumerate(index.nearest_to_all(vectors[:90], 10, list(range(90)))):
        exact = (dense @ dense[q]).round(6)
        exact[q] = 0
        best = np.sort(exact)[::-1][:10]
        assert np.allclose(scores, best[best > 0], atol=2e-6) and np.allclose(exact[rows], scores, atol=2e-6)
