"""Extract the main text of web pages by labelling blocks with a recurrent network (based on Leonhardt et al., 2020).

No manual annotation is needed. The labeller is trained on synthetic pages, whose labels are known by construction and
whose markup may be misleading, and on sampled pages with unambiguous markup. Each page is used with its markup roles
intact, partially masked and fully masked, so the model also learns to identify the article from context.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import enumerate_groups, counts_to_offsets
from stationcast.llm.fitting import minimize_adam
from stationcast.llm.frames import bounded_sample, map_texts
from stationcast.llm.html_blocks import (
    ALL_ROLES_MASK,
    CLUE_BITS,
    MAIN_ROLES_MASK,
    PATH_BITS,
    BOILERPLATE_ROLES_MASK,
    Block,
    extract_leaf_blocks,
)
from stationcast.llm.layouts import SyntheticPageGenerator
from stationcast.llm.lstm import BiLstm
from stationcast.llm.words import split_words

WORD_BUCKETS = 32
_BATCH_PAGES = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration for the block labeller.

    Training uses at most ``sample_pages`` sampled pages of up to ``page_bytes`` each, plus ``practice_pages``
    synthetic pages. Each page is one untruncated training sequence.
    """

    sample_pages: int = 200
    page_bytes: int = 1 << 18
    practice_pages: int = 1500
    units: int = 16
    steps: int = 600
    seed: int = 0


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per block (tag path, DOM position, size and hashed words) and each page's row offset."""
    offsets = counts_to_offsets([len(blocks) for blocks in pages])
    texts, *numeric_fields = zip(
        *(block for blocks in pages for block in blocks), strict=True
    )
    path, depth, closed, opened, parent, link_chars, _ = np.array(numeric_fields)
    path = np.where(path & BOILERPLATE_ROLES_MASK, path, path & ~CLUE_BITS)
    page_idx, _ = enumerate_groups(np.diff(offsets))
    words = split_words(pa.array(texts, pa.string()))
    buckets = words.text_of_word * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).view(
        np.int64
    )
    sizes = np.maximum(words.counts, 1)
    term_freqs = (
        np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
            -1, WORD_BUCKETS
        )
        / sizes[:, None]
    )
    _, sibling_group = np.unique(page_idx << 32 | parent, return_inverse=True)
    page_has_role = [
        np.bincount(page_idx, path & PATH_BITS[role])[page_idx] > 0
        for role in ("article", "content")
    ]
    structural_features = [
        np.ones(len(texts)),
        path & BOILERPLATE_ROLES_MASK > 0,
        *page_has_role,
        *(np.log1p(count) / 2 for count in (depth, closed, opened, sizes)),
        np.minimum(link_chars / np.fromiter(map(len, texts), int), 1),
        np.bincount(sibling_group, sizes)[sibling_group]
        / np.bincount(page_idx, sizes)[page_idx],
    ]
    path_bits = path[:, None] >> np.arange(len(PATH_BITS)) & 1
    return (
        np.column_stack([path_bits, *structural_features, term_freqs]).astype(
            np.float32
        ),
        offsets,
    )


def _join_kept_blocks(blocks: Sequence[Block], kept: Sequence[bool]) -> str:
    parts, needs_space = [], False
    for block, is_kept in zip(blocks, kept, strict=True):
        needs_space |= block.spaced
        if is_kept:
            parts.append(" " * (needs_space and bool(parts)) + block.text)
            needs_space = False
    return "".join(parts)


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLstm

    def _extract(self, htmls: pa.Array) -> pa.Array:
        pages = [extract_leaf_blocks(html or "") for html in htmls.to_pylist()]
        if not any(pages):
            return pa.array([""] * len(pages))
        features, offsets = featurize_blocks(pages)
        is_main = (self.network.logits(features, offsets) > 0).tolist()
        return pa.array(
            map(
                _join_kept_blocks,
                pages,
                (is_main[start:stop] for start, stop in pairwise(offsets)),
            ),
            pa.string(),
        )

    def main_text(self, html: Column | str = "html") -> Column:
        """Return a column with each full page's article blocks in document order, joined by single spaces."""
        return map_texts(html, self._extract, "string")


def _is_ambiguous(block: Block) -> bool:
    """Return whether a block is inside both main content and a boilerplate element whose role is uncertain there."""
    strong_signal = block.path & (PATH_BITS["declared"] | PATH_BITS["wholly"])
    ambiguous_signal = block.path & (
        PATH_BITS["everyday"] | PATH_BITS["also_main"] | PATH_BITS["header"]
    )
    return bool(
        block.path & MAIN_ROLES_MASK
        and block.path & BOILERPLATE_ROLES_MASK
        and (ambiguous_signal or not strong_signal)
    )


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Derive labels from markup: True for blocks inside the article and outside any boilerplate element.

    Return an empty list if any block is ambiguous.
    """
    if any(map(_is_ambiguous, blocks)):
        return []
    for role in ("article", "content"):
        if any(
            labels := [
                bool(block.path & PATH_BITS[role])
                and not block.path & BOILERPLATE_ROLES_MASK
                for block in blocks
            ]
        ):
            break
    return labels


def _augment_page(blocks: Sequence[Block], rng: Random) -> list[list[Block]]:
    """Return the original page and variants with random boilerplate roles, main roles or all roles masked."""

    def mask_roles(outside_mask: int, inside_mask: int) -> list[Block]:
        return [
            b._replace(
                path=b.path
                & ~(inside_mask if b.path & MAIN_ROLES_MASK else outside_mask)
            )
            for b in blocks
        ]

    boilerplate_subset = BOILERPLATE_ROLES_MASK & rng.getrandbits(len(PATH_BITS))
    return [
        list(blocks),
        mask_roles(boilerplate_subset, 0),
        mask_roles(MAIN_ROLES_MASK, MAIN_ROLES_MASK),
        mask_roles(ALL_ROLES_MASK, ALL_ROLES_MASK),
    ]


def fit_block_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> BlockLabeller:
    """Train a labeller on a sample of the ``html`` in ``pages``. If no page is usable, only synthetic pages are used."""
    htmls = bounded_sample(pages.select("html"), config.sample_pages, ["html"])
    htmls = sorted(htmls.filter(F.octet_length("html") <= config.page_bytes).collect())
    sample = [extract_leaf_blocks(row.html) for row in htmls]
    page_rng = Random(config.seed)
    generator = SyntheticPageGenerator(
        [word for blocks in sample for block in blocks for word in block.text.split()],
        page_rng,
    )
    labelled_pages = [
        (blocks, labels)
        for blocks in sample
        if any(labels := labels_from_markup(blocks))
    ]
    labelled_pages += [generator.labelled_page() for _ in range(config.practice_pages)]

    examples = [
        (variant, labels)
        for blocks, labels in labelled_pages
        for variant in _augment_page(blocks, page_rng)
    ]
    features = np.concatenate(
        [
            featurize_blocks(batch)[0]
            for batch in batched((variant for variant, _ in examples), _BATCH_PAGES)
        ]
    )
    labels = np.concatenate([labels for _, labels in examples])
    offsets = counts_to_offsets([len(variant) for variant, _ in examples])
    rng = np.random.default_rng(config.seed)
    network = BiLstm.untrained(features.shape[1], config.units, rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(examples), size=_BATCH_PAGES)
        starts = offsets[batch_idx]
        lengths = np.diff(offsets)[batch_idx]
        page_idx, block_idx = enumerate_groups(lengths)
        return network.gradients(
            features[starts[page_idx] + block_idx],
            counts_to_offsets(lengths),
            labels[starts[page_idx] + block_idx],
        )

    minimize_adam(
        network.parameters,
        compute_batch_gradients,
        config.steps,
        rates=[0.02, 0.01, 0.02, 0.05],
    )
    return BlockLabeller(network)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace the ``text`` and ``n_chars`` columns with the main text of ``html`` and its length.

    Null or empty HTML and pages without an article produce empty text. Malformed markup is parsed on a best-effort
    basis. Each row is processed independently and without truncation, so null ids, null URLs and duplicate rows are
    allowed. Empty input produces an empty DataFrame.
    """
    return pages.withColumn("text", labeller.main_text()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
