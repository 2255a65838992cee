"""Naive reference implementations of the corpus operators, used as test oracles."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, pairwise
from os.path import commonprefix
from struct import pack

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from sectorflow.llm.gru import ByteTagger
from sectorflow.llm.tokenizing import tokenizer_file
from sectorflow.llm.url_filter import SEED_WORDS

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def score_urls(
    urls: set[tuple[str, str]], htmls: list[str]
) -> dict[tuple[str, str], tuple[list[str], float]]:
    """Map each (host, path) to its most likely word segmentation and its naive Bayes block probability."""
    tokens = (
        token
        for html in htmls
        for token in split_words(re.sub("<[^<>]*>", " ", html).lower())
    )
    word_counts = Counter(
        word
        for token in tokens
        if (word := re.sub("[.,;:!?]$", "", token)).isalpha() and len(word) <= 24
    )
    long_seeds = [seed for seed in SEED_WORDS if len(seed) >= 5]
    char_counts = Counter("".join([*word_counts, *long_seeds]))
    total = max(word_counts.total() + len(long_seeds), 10**6)

    def unigram_prob(word: str) -> float:
        char_prob = math.prod(
            char_counts[char] / char_counts.total() or 1 / total for char in word
        )
        return (
            word_counts[word]
            or word in long_seeds
            or char_prob / (total if len(word) < 4 else 1)
        ) / total

    @cache
    def segment(name: str) -> list[str]:
        candidates = [
            [name[:size], *segment(name[size:])] for size in range(1, len(name) + 1)
        ]
        return max(
            candidates,
            key=lambda words: math.prod(map(unigram_prob, words)),
            default=[],
        )

    words_by_url = {}
    examples = {True: [{seed} for seed in SEED_WORDS], False: []}
    for url in urls:
        names = re.findall(r"[^\W\d_]+", " ".join(url).lower())
        words = words_by_url[url] = [
            word
            for name in names
            for word in ([name] if name in SEED_WORDS else segment(name))
        ]
        if seed := min(set(names) & set(SEED_WORDS), default=None):
            examples[True].append(set(words) - {seed})
        elif set(words).isdisjoint(SEED_WORDS):
            examples[False].append(set(words))
    block_counts, allow_counts = (
        Counter(word for bag in examples[label] for word in bag)
        for label in (True, False)
    )
    pooled, scores = block_counts + allow_counts, {}
    for url, words in words_by_url.items():
        block_score, allow_score = (
            (len(examples[label]) + 1)
            * math.prod(
                0.9 * counts[word] / counts.total()
                + 0.1 * pooled[word] / pooled.total()
                for word in pooled.keys() & words
            )
            for label, counts in ((True, block_counts), (False, allow_counts))
        )
        scores[url] = words, block_score / (block_score + allow_score)
    return scores


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by duplicate 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    dup_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(dup_positions),
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_text(name: str, text: str | None, end_id: int) -> list[int]:
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(
    sets: dict[int, set], threshold: Fraction
) -> list[tuple[int, int]]:
    def jaccard(left: set, right: set) -> Fraction | int:
        overlap = len(left & right)
        return overlap and Fraction(overlap, len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if jaccard(sets[a], sets[b]) >= threshold
    ]


def groups(
    sets: dict[int, set], edges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Return each document's id, set size, smallest id in its connected component, and degree."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], len(neighbours[doc_id]))
        for doc_id in sets
    ]


def deduplicate_lines(docs: list[tuple[int, str]]) -> list[tuple[int, str, int]]:
    """Return each document's id, deduplicated text and removed line count, using a sequential scan in id order."""
    seen, cleaned = set(), []
    for doc_id, text in sorted(docs):
        chunks, kept_lines, prev_hash = [[]], [], 0
        for line in text.split("\n"):
            chunks[-1].append(line)
            line_hash = xxh64_intdigest(line.encode(), seed=42)
            rolling_hash = (line_hash ^ (prev_hash << 1 | prev_hash >> 63)) % 2**64
            prev_hash = line_hash
            if (rolling_hash - (rolling_hash >> 63 << 64)) % 3 == 0:
                chunks.append([])
        for is_duplicate, run in groupby(
            map(tuple, chunks), lambda chunk: chunk in seen or bool(seen.add(chunk))
        ):
            lines = [line for chunk in run for line in chunk]
            kept_lines += (
                []
                if is_duplicate and sum(bool(split_words(line)) for line in lines) > 1
                else lines
            )
        cleaned.append(
            (doc_id, "\n".join(kept_lines), sum(map(len, chunks)) - len(kept_lines))
        )
    return cleaned


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, count: int = 10
) -> list[tuple[float, int]]:
    """Return (Euclidean distance, id) for the query's ``count`` nearest neighbours, excluding the query itself."""
    points = np.array(list(vectors.values()), np.float32).astype(float)
    distances = np.linalg.norm(
        points - np.array(vectors[query_id], np.float32), axis=1
    ).tolist()
    return sorted(
        (distance, vec_id)
        for distance, vec_id in zip(distances, vectors)
        if vec_id != query_id
    )[:count]


@cache
def _load_tokenizer_pair() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    tokenizer_a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")),
        char_to_byte,
    )


def align_tokens(text: str | None) -> tuple[list[tuple], list[tuple[int, int]]]:
    """Return a text's aligned groups as (start byte, end byte, A ids, B ids) and its links as (A id, B id)."""
    tokenizer_a, tokenizer_b, char_to_byte = _load_tokenizer_pair()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [
        bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token))) for token in a_ids
    ]
    pieces = [tokenizer_b.id_to_piece(token).replace("▁", " ") for token in b_ids]
    b_bytes = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in pieces
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    token_idx = list(
        zip(
            *(
                [i for i, token in enumerate(tokens) for _ in token]
                for tokens in (a_bytes, b_bytes)
            )
        )
    )
    boundaries = [
        i
        for i, (prev, curr) in enumerate(pairwise(token_idx), 1)
        if prev[0] != curr[0] and prev[1] != curr[1]
    ]
    token_groups = [
        (
            start,
            end,
            a_ids[token_idx[start][0] : token_idx[end - 1][0] + 1],
            b_ids[token_idx[start][1] : token_idx[end - 1][1] + 1],
        )
        for start, end in pairwise([0, *boundaries, len(token_idx)])
    ]
    return token_groups, [
        (a_ids[a_idx], b_ids[b_idx]) for a_idx, b_idx in dict.fromkeys(token_idx)
    ]


def compute_alignment_scores(docs: list[tuple]) -> list[tuple]:
    """Return one row of alignment statistics for each (id, text).

    A row holds the id; the numbers of A tokens, B tokens, groups, links and best links; the summed corpus frequency
    of all the document's links; and the serialized groups. A best link is a most frequent link for its B token.
    """
    alignments = [align_tokens(text) for _, text in docs]
    link_counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    rows = []
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (token_groups, links) in zip(docs, alignments):
        token_counts = [
            sum(len(group[field]) for group in token_groups) for field in (2, 3)
        ]
        scores = sum(link_counts[link] == max_counts[link[1]] for link in links), sum(
            map(link_counts.get, links)
        )
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[2:])
            for group in token_groups
        )
        rows.append(
            (doc_id, *token_counts, len(token_groups), len(links), *scores, serialized)
        )
    return rows


def extract_alphabetic_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(_LOWER))


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def group_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form's count) rows by comparing all word pairs."""
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def _chained_hash(*values: bytes | None) -> int:
    """Reproduce Spark's multi-column ``xxhash64``: each hash seeds the next, and nulls are skipped."""
    state = 42
    for value in values:
        state = state if value is None else xxh64_intdigest(value, state)
    return state - 2**64 * (state >> 63)


def sample_mixture(
    docs: list[tuple[int, str, str]],
    token_counts: dict[int, int],
    block_tokens: int = 2**16,
) -> list[tuple]:
    """Return (id, source, epoch, block, source weight) samples, targeting 95% of maximum entropy within four epochs."""
    sizes = Counter()
    for doc_id, _, source in docs:
        sizes[source] += token_counts[doc_id]
    low, high, samples = 0, 1, []
    for _ in range(60):
        exponent = (low + high) / 2
        weights = {
            source: size**exponent / sum(n**exponent for n in sizes.values())
            for source, size in sizes.items()
        }
        meets_entropy = -sum(
            weight * math.log(weight) for weight in weights.values()
        ) >= 0.95 * math.log(len(sizes))
        exceeds_max_epochs = any(
            weights[source] * sizes.total() > 4 * size for source, size in sizes.items()
        )
        low, high = (
            (exponent, high) if meets_entropy or exceeds_max_epochs else (low, exponent)
        )
    seed = pack("<i", 0)
    for source, size in sizes.items():
        budget, n_blocks = round(weights[source] * sizes.total()), math.ceil(
            size / block_tokens
        )
        id_by_hash = {
            _chained_hash(pack("<q", i), text.encode(), seed): i
            for i, text, name in docs
            if name == source
        }
        for epoch in range(4):
            epoch_key = (_chained_hash(source.encode(), pack("<i", False)), epoch)
            block_keys = [
                _chained_hash(*(pack("<q", n) for n in (*epoch_key, block)), seed)
                for block in range(n_blocks)
            ]
            for key in sorted(
                id_by_hash, key=lambda key: (block_keys[key % n_blocks], key)
            ):
                if token_counts[id_by_hash[key]] <= 2 * budget:
                    samples.append(
                        (
                            id_by_hash[key],
                            source,
                            epoch,
                            key % n_blocks,
                            weights[source],
                        )
                    )
                budget -= token_counts[id_by_hash[key]]
    return samples


def predict_language_probs(
    model: ByteTagger, text: str, window: int = 128
) -> np.ndarray:
    """Return class probabilities averaged over a text's bytes, running the bidirectional GRU one byte at a time."""

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + abs(values))

    data, byte_probs = text.encode(), []
    for start in range(0, len(data), window):
        steps = list(enumerate(data[start : start + window]))
        logits = np.tile(model.bias.astype(float), (len(steps), 1))
        for direction, sequence in enumerate([steps, steps[::-1]]):
            state = np.zeros(model.readout.shape[2])
            for i, byte in sequence:
                input_proj = model.inputs[direction, :, byte]
                hidden_proj = state @ model.recurrent[direction]
                update, reset = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
                state = (1 - update) * state + update * softsign(
                    input_proj[2] + reset * hidden_proj[2]
                )
                logits[i] += model.readout[direction] @ state
        byte_probs += [np.exp(row) / np.exp(row).sum() for row in logits]
    return np.mean(byte_probs, axis=0)
