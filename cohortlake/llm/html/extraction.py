"""Wrapper inference and main-text extraction over a crawl.

Pages are read twice. The first pass reduces each page to an outline: its shape, and the sizes and
hashes of its text blocks. The outlines are used to infer each host's wrapper and aggregate its slot
statistics across all pages. The second pass joins each page to those statistics. The join key is a
page hash, so even a very large host is distributed across the cluster.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.llm.arrays import slice_batches, lengths_to_offsets
from cohortlake.llm.html.content import (
    WrapperTermStats,
    score_text_blocks,
    extract_article_blocks,
)
from cohortlake.llm.html.evidence import compute_slot_evidence
from cohortlake.llm.html.markup import parse
from cohortlake.llm.html.templates import MAX_TERMS, Templates, infer_templates
from cohortlake.llm.html.wrapper import Term
from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.operators.skew import find_heavy_keys, ensure_min_partitions
from cohortlake.scratch import materialize, releasing

_BATCH_BYTES = 1 << 20
_SLICE_BYTES = 4 << 20
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = """
    page binary, host string, shape binary, terms string, term_of array<int>, elements array<int>,
    blocks array<struct<term int, text long, chars int, linked int, prominence int,
                        is_heading boolean>>
"""

Batches = Iterator[pa.RecordBatch]


def extract_main_text(
    pages: DataFrame, batch_bytes: int = _BATCH_BYTES, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Extract the article text from each page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``blocks``, where ``text`` is the blocks joined by a
    space in document order. Character references are decoded and whitespace is collapsed.
    ``batch_bytes`` sets how much shape data a task aligns at a time and does not affect the result.
    A host gets multiple wrappers if its pages are too dissimilar to fit one of ``max_terms`` terms.

    Null or empty pages, and pages without an article, produce empty text. Malformed HTML is parsed
    roughly as in a browser, and pages are never truncated. Pages whose URL is null or has no host
    are treated as one site. Every input row produces one output row regardless of its id, but
    duplicate pages count only once in the statistics. Empty input produces an empty result.
    """
    pages_with_host = _with_host(pages)
    with releasing(pages.sparkSession) as keep:
        outlines, templates = _infer_outlines_and_templates(
            pages_with_host, batch_bytes, max_terms
        )
        slot_mappings = materialize(templates.places)
        mapped_outlines = lookup_join(
            outlines.drop("host", "terms", "term_of"), slot_mappings, ["shape"]
        )
        evidence = materialize(
            compute_slot_evidence(materialize(mapped_outlines), slot_mappings)
        )
        page_stats = lookup_join(
            outlines.select("page", "shape", "term_of"), evidence, ["shape"]
        )
        page_stats = keep(page_stats.drop("shape"))
    heavy_keys = find_heavy_keys(
        pages_with_host, ["page"], max_rows=pages.count() - page_stats.count() + 1
    )
    joined = salted_join(
        pages_with_host.drop("host"), page_stats, ["page"], "left", heavy_keys
    )
    extracted = joined.mapInArrow(
        _extract_text_batches, "page_id long, url string, blocks array<string>"
    )
    return extracted.select(
        "page_id", "url", F.array_join("blocks", " ").alias("text"), "blocks"
    )


def infer_wrappers(
    pages: DataFrame, batch_bytes: int = _BATCH_BYTES, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return each template's ``host``, regular ``expression`` and number of ``pages``."""

    @F.arrow_udf("string")
    def to_expression(terms: pa.Array) -> pa.Array:
        return pa.array(
            [Term.loads(text).expression() for text in terms.to_pylist()], pa.string()
        )

    with releasing(pages.sparkSession) as keep:
        outlines, templates = _infer_outlines_and_templates(
            _with_host(pages), batch_bytes, max_terms
        )
        shape_counts = outlines.groupBy("shape").count().join(templates.places, "shape")
        page_counts = shape_counts.groupBy("wrapper").agg(F.sum("count").alias("pages"))
        wrappers = templates.wrappers.join(page_counts, "wrapper")
        return keep(
            wrappers.select("host", to_expression("terms").alias("expression"), "pages")
        )


def _with_host(pages: DataFrame) -> DataFrame:
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1).alias(
            "host"
        ),
    )
    return pages_with_host.withColumn(
        "page", F.unhex(F.sha2(F.concat_ws("/", "host", "html"), 256))
    )


def _infer_outlines_and_templates(
    pages: DataFrame, batch_bytes: int, max_terms: int
) -> tuple[DataFrame, Templates]:
    """Return the deduplicated page outlines and the templates inferred for their hosts."""
    schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_outline_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            outline_rows = [_build_outline(**row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(outline_rows, arrow_schema)

    input_df = ensure_min_partitions(pages.select("page", "host", "html"))
    outlines = materialize(
        input_df.mapInArrow(build_outline_batches, schema).dropDuplicates(["page"])
    )
    shapes = materialize(outlines.select("host", "shape", "terms").distinct())
    return outlines, infer_templates(shapes, batch_bytes, max_terms)


def _build_outline(page: bytes, host: str, html: str) -> dict:
    tree = parse(html)
    shape = Term.of(tree)
    terms = shape.dumps()
    term_indices = shape.numbers()
    blocks = []
    for block, prominence, is_heading in score_text_blocks(tree):
        text_hash = xxhash.xxh3_64_intdigest(block.text.encode()) >> 1
        size = len(block.text)
        blocks.append(
            (
                term_indices[block],
                text_hash,
                size,
                block.link_chars,
                prominence,
                is_heading,
            )
        )
    return {
        "page": page,
        "host": host,
        "shape": xxhash.xxh3_128_digest(f"{host}/{terms}".encode()),
        "terms": terms,
        "term_of": [term_indices[element] for element in tree.walk()],
        "elements": [len(term.matches) for term in shape.walk()],
        "blocks": blocks,
    }


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        fields = batch["evidence"].flatten().flatten()
        values = [field.to_numpy(zero_copy_only=False).tolist() for field in fields]
        term_stats = list(map(WrapperTermStats, *values))
        offsets = lengths_to_offsets(batch["evidence"].value_lengths().to_numpy())
        indices_by_page = batch["term_of"].to_numpy(zero_copy_only=False)
        articles = []
        for html, offset, term_indices in zip(
            batch["html"].to_pylist(), offsets, indices_by_page
        ):
            element_stats = [
                term_stats[index] for index in (offset + term_indices).tolist()
            ]
            articles.append(extract_article_blocks(parse(html), element_stats))
        blocks = pa.array(articles, pa.list_(pa.string()))
        yield batch.select(["page_id", "url"]).append_column("blocks", blocks)
