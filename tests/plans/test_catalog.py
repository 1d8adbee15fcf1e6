import csv
import io
import json
from contextlib import suppress
from fractions import Fraction
from pathlib import Path
from statistics import quantiles

import pytest
from pyspark.sql.types import StructType

from stockloom.plans import catalog
from stockloom.plans.catalog.ingest import ingest_files
from stockloom.schemas import SCHEMAS, SCRAPED_FIELDS
from stockloom.sources.tables import MissingTableError
from stockloom.sources.text_files import WRITE_OPTIONS
from stockloom.sources.warehouse import open_tables
from tests import brute_force
from tests.awkward import EDGE_TEXTS
from tests.support import (
    assert_rows,
    read_table,
    rows_of,
    create_table_df,
    write_tables,
)

LOOKUPS = ("brand", "category", "color", "material")


def lookup_ids(data_dir: str) -> dict[str, dict]:
    rows = brute_force.parse_scraped_rows(read_table(data_dir, "raw_catalog"))
    return {name: brute_force.assign_ids(row[name] for row in rows) for name in LOOKUPS}


def read_scraped_products(data_dir: str) -> dict[int, dict]:
    return brute_force.scraped_products(read_table(data_dir, "raw_catalog"))


def expected_attributes(data_dir: str) -> list[dict]:
    products = read_scraped_products(data_dir)
    prices = [
        Fraction(row["price"]) for row in products.values() if row["price"] is not None
    ]
    percentiles = quantiles(prices, n=100, method="inclusive")
    attributes = []
    for product_id, row in products.items():
        price = row["price"]
        description = repr(brute_force.literal(row["description_raw"]))
        bucket_index = (
            None
            if price is None
            else (price > percentiles[32]) + (price > percentiles[65])
        )
        num_sizes = 0 if row["size_raw"] is None else row["size_raw"].count(",") + 1
        color = (row["color_raw"] or "").lower()
        attributes.append(
            {
                "product_id": product_id,
                "price": price,
                "price_bucket": {0: "Low", 1: "Mid", 2: "High"}.get(bucket_index),
                "num_sizes": num_sizes,
                "has_multiple_sizes": num_sizes > 1,
                "num_images": len(brute_force.parse_list(row["images_raw"])),
                "description_clean": description,
                "desc_length_chars": len(description),
                "has_neutral_color": any(
                    word in color for word in ("black", "white", "grey", "beige")
                ),
            }
        )
    return attributes


def test_build_writes_eight_consistent_tables(spark, data_dir, warehouse):
    ids = lookup_ids(data_dir)
    products = read_scraped_products(data_dir)
    foreign_keys = {
        key: [ids[name].get(row[name]) for name in LOOKUPS]
        for key, row in products.items()
    }
    assert_rows(
        catalog.catalog_build(spark, data_dir, warehouse.root),
        [
            (
                key,
                row["sku"],
                row["product_name"],
                row["url"],
                *foreign_keys[key],
                row["price"],
            )
            for key, row in products.items()
        ],
    )

    tables = open_tables(spark, warehouse.root)
    assert len(tables.names()) == 8
    for name in tables.names():
        assert set(StructType.fromDDL(SCHEMAS[name])) <= set(tables.read(name).schema)
    for name in LOOKUPS:
        assert {row[1]: row[0] for row in tables.read(f"dim_{name}").collect()} == ids[
            name
        ]
    sizes_df = tables.sql(
        "SELECT product_id, size_label FROM {bridge_product_size} JOIN {dim_size} USING (size_id)"
    )
    raw_sizes = {
        key: row["size_raw"].split(",")
        for key, row in products.items()
        if row["size_raw"] is not None
    }
    assert_rows(
        sizes_df,
        {(key, label.strip()) for key, labels in raw_sizes.items() for label in labels},
    )
    attributes_df = tables.read("fact_product_attributes")
    assert_rows(
        attributes_df,
        [
            [row[name] for name in attributes_df.columns]
            for row in expected_attributes(data_dir)
        ],
    )


def test_rebuild_and_missing_source_leave_tables_unchanged(
    spark, awkward_dir, warehouse, tmp_path, request
):
    def snapshot_tables() -> dict:
        tables = open_tables(spark, warehouse.root)
        return {name: rows_of(tables.read(name)) for name in tables.names()}

    catalog.catalog_build(spark, awkward_dir, warehouse.root)
    initial_snapshot = snapshot_tables()
    request.getfixturevalue("at_scale")
    catalog.catalog_build(spark, awkward_dir, warehouse.root)
    with pytest.raises(MissingTableError):
        catalog.catalog_build(spark, str(tmp_path / "nowhere"), warehouse.root)
    assert snapshot_tables() == initial_snapshot


def test_lookup_ids_are_assigned_in_first_seen_order(spark, data_dir):
    expected = [
        (
            name,
            member_id,
            member,
            member.partition(",")[0] if name == "material" and member else None,
        )
        for name, members in lookup_ids(data_dir).items()
        for member, member_id in members.items()
    ]
    assert_rows(catalog.catalog_lookups(spark, data_dir), expected)


def test_attributes(spark, data_dir):
    assert_rows(
        catalog.catalog_attributes(spark, data_dir),
        [row.values() for row in expected_attributes(data_dir)],
    )


def test_image_positions_are_preserved(spark, data_dir):
    images = [
        (product_id, position, url)
        for product_id, row in read_scraped_products(data_dir).items()
        for position, url in enumerate(brute_force.parse_list(row["images_raw"]), 1)
        if isinstance(url, str)
    ]
    assert_rows(
        catalog.catalog_images(spark, data_dir),
        [(*image, key) for key, image in enumerate(images, 1)],
    )


def test_product_upsert_is_idempotent(spark, awkward_dir, warehouse):
    catalog.product_upsert(spark, awkward_dir, warehouse.root)
    merged_df = open_tables(spark, warehouse.root).read("dim_product")
    rerun_df = catalog.product_upsert(spark, awkward_dir, warehouse.root)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged", "retained"}
    assert rows_of(open_tables(spark, warehouse.root).read("dim_product")) == rows_of(
        merged_df
    )

    preserved_cols = (
        "product_id",
        "sku",
        "brand_id",
        "category_id",
        "num_sizes",
        "description_clean",
    )
    assert set(
        rows_of(open_tables(spark, awkward_dir).read("dim_product"), *preserved_cols)
    ) < set(rows_of(merged_df, *preserved_cols))


def test_ingest_loads_valid_records_and_quarantines_invalid_ones(
    spark, tmp_path, warehouse
):
    # Synthetic scraper records; the last four are intentionally malformed.
    feed = [
        (
            1,
            "json",
            '{"sku": "007", "price": 19.90, "name": " Coat ", "crawl": {"sku": "x"}}',
        ),
        (2, "csv", 'u,"Coat, ""long""\nline",,"",£5,red\\,007,[],[]'),
        (3, "csv", ",,,,,,,,"),
        (4, "json", '{"sku": "00'),
        (5, "csv", "a,b"),
        (6, "JSON", "{}"),
        (7, None, None),
    ]
    data_dir = write_tables(tmp_path / "data", catalog_feed=feed)
    catalog.catalog_ingest(spark, data_dir, warehouse.root)
    assert_rows(
        catalog.catalog_ingest(spark, data_dir, warehouse.root),
        [
            (1, "landed", None, " Coat ", None, None, "19.90", None, "007", None, None),
            (
                2,
                "landed",
                "u",
                'Coat, "long"\nline',
                None,
                None,
                "£5",
                "red\\",
                "007",
                "[]",
                "[]",
            ),
            (3, "landed", *[None] * 9),
            *[(feed_id, "rejected", *[None] * 9) for feed_id in (4, 5, 6, 7)],
        ],
    )
    tables = open_tables(spark, warehouse.root)
    assert_rows(tables.read("catalog_quarantine"), feed[3:])
    assert tables.read("raw_catalog").where("ingestion_ts IS NOT NULL").count() == 3


def test_feed_parsing_matches_stdlib_json_and_csv(spark, generated_dir):
    def parse_payload(feed_format: str, payload: str) -> list | None:
        with suppress(TypeError, ValueError, AttributeError, csv.Error):
            if feed_format == "json":
                return list(
                    map(
                        json.loads(payload, parse_float=str, parse_int=str).get,
                        SCRAPED_FIELDS,
                    )
                )
            (record,) = csv.reader(io.StringIO(payload, newline=""), strict=True)
            if feed_format == "csv" and len(record) == 9:
                return [value or None for value in record]
        return None

    feed = read_table(generated_dir, "catalog_feed")
    records = {
        row["feed_id"]: parse_payload(row["feed_format"], row["payload"])
        for row in feed
    }
    expected = [
        (key, "landed" if values else "rejected", *(values or [None] * 9))
        for key, values in records.items()
    ]
    assert_rows(catalog.catalog_ingest(spark, generated_dir), expected)


@pytest.mark.parametrize("file_format", WRITE_OPTIONS)
def test_file_ingest_preserves_values(spark, tmp_path, warehouse, file_format):
    texts = [*EDGE_TEXTS, "007", None]
    rows = [
        {"id_raw": raw_id, "url": text, "sku_raw": text, "images_raw": text}
        for raw_id, text in enumerate(texts)
    ]
    source_dir = str(tmp_path / "scrape")
    source_df = (
        create_table_df(spark, "raw_catalog", rows).drop("ingestion_ts").repartition(3)
    )
    source_df.write.save(source_dir, format=file_format, **WRITE_OPTIONS[file_format])

    ingest_files(warehouse, source_dir, file_format)
    ingest_files(warehouse, source_dir, file_format)
    expected_texts = [
        (text or None) if file_format == "csv" else text for text in texts
    ]
    ingested_df = warehouse.read("raw_catalog").select(
        "id_raw", "url", "sku_raw", "images_raw"
    )
    assert_rows(
        ingested_df,
        [(raw_id, text, text, text) for raw_id, text in enumerate(expected_texts)],
    )


def test_file_ingest_assigns_sequential_ids_and_writes_nothing_on_failure(
    tmp_path: Path, warehouse
):
    source_dir = tmp_path / "scrape"
    source_dir.mkdir()
    (source_dir / "b.json").write_text(
        '{"name": "third"}\n{"name": "fourth", "sku": "a much longer file"}\n'
    )
    (source_dir / "a.json").write_text('{"name": "first"}\n{}\n')
    ingest_files(warehouse, str(source_dir), "json", numbered=False)

    (source_dir / "c.json").write_text('{"name": "cut off on purpo')
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        ingest_files(warehouse, str(source_dir), "json", numbered=False)
    with pytest.raises(FileNotFoundError):
        ingest_files(warehouse, str(tmp_path / "nowhere"), "json")
    ingested_rows = rows_of(warehouse.read("raw_catalog"), "id_raw", "product_name")
    assert ingested_rows == [(0, "first"), (1, None), (2, "third"), (3, "fourth")]
