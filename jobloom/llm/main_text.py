"""Main text extraction from web pages, keeping the blocks that a recurrent labeller classifies as article content."""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length, octet_length, xxhash64

from jobloom.llm.batches import sliced_udf
from jobloom.llm.block_labeller import BlockLabeller, fit_block_labeller
from jobloom.llm.frames import text_or_empty
from jobloom.llm.html_blocks import extract_leaf_blocks
from jobloom.llm.html_examples import SyntheticLayoutGenerator, label_from_markup


def fit_main_text_model(
    pages: DataFrame,
    sample_pages: int = 150,
    max_page_bytes: int = 200_000,
    layouts: int = 2500,
    steps: int = 600,
    seed: int = 0,
) -> BlockLabeller:
    """Train the labeller on a sample of `pages` (page_id, html) and `layouts` synthetic pages built from its text.

    Samples `sample_pages` pages by hash, then drops those larger than `max_page_bytes`. The sample needs no labels
    and may be empty. To train on hand-labelled pages, call `fit_block_labeller` directly.
    """
    sampled_ids = (
        pages.select("page_id").orderBy(xxhash64("page_id")).limit(sample_pages)
    )
    sample = pages.join(broadcast(sampled_ids), "page_id", "left_semi").select(
        text_or_empty("html").alias("html")
    )
    rows = (
        sample.filter(octet_length("html") <= max_page_bytes)
        .orderBy("html")
        .limit(sample_pages)
        .collect()
    )
    parsed_pages = [extract_leaf_blocks(row.html) for row in rows]

    generator = SyntheticLayoutGenerator(
        [
            block.text
            for blocks in parsed_pages
            for block in blocks
            if len(block.text) > 80
        ],
        seed,
    )
    examples = [
        *filter(None, map(label_from_markup, parsed_pages)),
        *(generator.example() for _ in range(layouts)),
    ]
    return fit_block_labeller(examples, steps, seed)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, threshold: float = 0.5
) -> DataFrame:
    """Add the article `text` of each full `html`, one block per line, and its length in code points as `n_chars`.

    Scripts, styles, comments and hidden elements are excluded; the labeller classifies all other blocks. A page that
    is null, empty or has no article yields an empty string. Does not shuffle, and preserves duplicate rows.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        parsed_pages = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
        content_masks = np.split(
            labeller.probabilities(parsed_pages) >= threshold,
            np.cumsum([len(page) for page in parsed_pages])[:-1],
        )
        content_blocks = (
            compress(page, mask)
            for page, mask in zip(parsed_pages, content_masks, strict=True)
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in content_blocks],
            pa.string(),
        )

    extracted_df = pages.withColumn(
        "text", sliced_udf(extract_batch, "string")(text_or_empty("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
