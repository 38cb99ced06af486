"""Extract the main text of web pages with an LSTM that classifies each block in the context of the whole page."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.llm.block_lstm import (
    PATH_BUCKETS,
    ForwardPass,
    Sequences,
    Weights,
    train,
)
from postingmill.llm.corpus import utf8_bytes
from postingmill.llm.html_blocks import Block, Element, parse_leaf_blocks
from postingmill.llm.page_layouts import (
    infer_labels_from_markup,
    generate_synthetic_page,
)
from postingmill.llm.tasks import map_rows, batch_by_size

_WORD_BUCKETS = 64
_SMOOTHING_WORDS = 4
_BATCH_BYTES = 1 << 20
_MAX_PADDED_BLOCKS = 10_000
_SENTENCE_ENDS = tuple('.!?。"”')

# Filler text for synthetic pages when the sampled pages contain no prose.
_FALLBACK_PROSE = [
    "A short line.",
    "Some words stand in for the running text of a page, which this corpus lacks. " * 4,
]


def fit_block_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 200_000,
    n_synthetic: int = 3_000,
) -> Weights:
    """Train the labeller on a hash-based sample of up to ``sample_size`` pages, each at most ``max_page_bytes``.

    The training set combines labels inferred from the markup with ``n_synthetic`` pages generated from the sampled text.
    """
    in_sample = (
        F.pmod(F.xxhash64("page_id", "html"), F.lit(max(pages.count(), 1)))
        < 2 * sample_size
    )
    sample = (
        pages.filter(in_sample & (F.octet_length("html") <= max_page_bytes))
        .select(utf8_bytes("html").alias("html"))
        .distinct()
        .orderBy(F.xxhash64("html"))
        .take(sample_size)
    )
    parsed = [
        blocks
        for row in sample
        if (blocks := parse_leaf_blocks(row.html.decode(errors="replace")))
    ]
    labelled = [(blocks, infer_labels_from_markup(blocks)) for blocks in parsed]
    prose = [
        block.text
        for blocks, labels in labelled
        for block, label in zip(blocks, labels)
        if label is not False and not block.link_share
    ]
    rng = Random(0)
    labelled += [
        generate_synthetic_page(prose or _FALLBACK_PROSE, rng)
        for _ in range(n_synthetic)
    ]
    return train(
        [
            _build_training_example(blocks, labels)
            for blocks, labels in labelled
            if set(labels) - {None}
        ]
    )


def extract_main_text(pages: DataFrame, labeller: Weights | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and block counts (``n_blocks``, ``n_kept``).

    The text contains the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed. If ``labeller`` is omitted, one is trained on ``pages``.

    Null or empty HTML and pages without an article yield empty text. Pages are never truncated, and malformed markup
    is tolerated. Rows are processed independently without a shuffle, so null or duplicate ids and URLs pass through.
    Other columns are ignored, and empty input produces empty output.
    """
    weights = pages.sparkSession.sparkContext.broadcast(
        labeller or fit_block_labeller(pages)
    )

    def extract_partition(rows):
        for batch in batch_by_size(rows, lambda row: len(row[2]) + 1, _BATCH_BYTES):
            parsed = [
                parse_leaf_blocks(html.decode(errors="replace")) for _, _, html in batch
            ]
            for (page_id, url, _), blocks, is_main in zip(
                batch, parsed, label_blocks(weights.value, parsed)
            ):
                text = "\n".join(block.text for block in compress(blocks, is_main))
                yield page_id, url, text, len(text), len(blocks), sum(is_main)

    schema = "page_id long, url string, text string, n_chars long, n_blocks long, n_kept long"
    return map_rows(
        pages.select("page_id", "url", utf8_bytes("html").alias("html")),
        extract_partition,
        schema,
    )


def label_blocks(
    weights: Weights, pages: Sequence[Sequence[Block]]
) -> list[list[bool]]:
    """Predict whether each block of each page is main text."""
    labels = [[] for _ in pages]
    for batch in _batch_by_length(
        (index for index, blocks in enumerate(pages) if blocks), pages
    ):
        sequences = Sequences.joined(
            [_extract_features(pages[index]) for index in batch]
        )
        is_main = ForwardPass(weights, sequences).probabilities >= 0.5
        for index, page_labels in zip(
            batch, np.split(is_main, np.cumsum(sequences.lengths))
        ):
            labels[index] = page_labels.tolist()
    return labels


def _batch_by_length(
    indexes: Iterable[int], pages: Sequence[Sequence[Block]]
) -> Iterator[list[int]]:
    pending = sorted(indexes, key=lambda index: len(pages[index]))
    while pending:
        batch_size = max(1, _MAX_PADDED_BLOCKS // len(pages[pending[-1]]))
        batch = [
            index
            for index in pending[-batch_size:]
            if 2 * len(pages[index]) >= len(pages[pending[-1]])
        ]
        yield batch
        del pending[-len(batch) :]


def _build_training_example(
    blocks: Sequence[Block], labels: Sequence[bool | None]
) -> tuple[Sequences, np.ndarray, np.ndarray]:
    # Weight by length, since misclassifying a long block affects more of the extracted text.
    sample_weights = [
        (label is not None) * math.log(2 + len(block.text) / 20)
        for block, label in zip(blocks, labels)
    ]
    return (
        _extract_features(blocks),
        np.array([bool(label) for label in labels]),
        np.array(sample_weights),
    )


def _extract_features(blocks: Sequence[Block]) -> Sequences:
    """Build one page's features: hashed tag paths, plus a hashed bag of words and layout features per block."""
    paths = [sorted(_hash_tag_path(block.element)) for block in blocks]
    block_words = [block.text.encode().lower().split() for block in blocks]
    word_counts = np.array([len(words) for words in block_words])
    hashes = np.fromiter(
        (crc32(word) for words in block_words for word in words),
        np.int64,
        word_counts.sum(),
    )
    flat_indexes = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts)
        + hashes % _WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        flat_indexes, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)
    term_frequencies = bucket_counts / (word_counts[:, None] + _SMOOTHING_WORDS)
    vectors = np.column_stack(
        [
            term_frequencies,
            np.log1p(word_counts) / 2 - 1,
            list(_extract_layout_features(blocks)),
        ]
    )
    path_sizes = np.array([len(path) for path in paths])
    path_buckets = np.array([bucket for path in paths for bucket in path])
    return Sequences(
        np.array([len(blocks)]), path_sizes, path_buckets, vectors.astype(np.float32)
    )


def _hash_tag_path(element: Element) -> list[int]:
    names = [
        *element.path,
        f">{element.tag}",
        f"{(element.parent or element).tag}>{element.tag}>",
    ]
    return [crc32(name.encode()) % PATH_BUCKETS for name in names]


def _extract_layout_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    root = blocks[0].element
    while root.parent:
        root = root.parent
    elements = [root, *(block.element for block in blocks), root]
    distances = [
        _tree_distance(source, target) for source, target in zip(elements, elements[1:])
    ]
    for block, from_prev, to_next in zip(blocks, distances, distances[1:]):
        parent = block.element.parent or root
        containers = block.element, parent, parent.parent or root
        ratios = (
            element.prose_length / (root.prose_length + 1) for element in containers
        )
        yield block.link_share, block.link_share > 0, block.text.endswith(
            _SENTENCE_ENDS
        ), *from_prev, *to_next, *ratios


def _tree_distance(source: Element, target: Element) -> tuple[float, ...]:
    """Return the capped, scaled step counts up and down the tree from ``source`` to ``target``, and a sibling flag."""
    up = down = 0
    while source is not target:
        if source.depth >= target.depth:
            source, up = source.parent, up + 1
        else:
            target, down = target.parent, down + 1
    return min(up, 5) / 2, min(down, 5) / 2, up == down == 1
