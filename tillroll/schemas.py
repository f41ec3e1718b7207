"""Input table schemas and their source file header mappings."""

from __future__ import annotations

CATEGORY_COLUMNS = ("category_0", "category_1", "category_2", "category_3")

# Maps column names to the Polish headers in the point-of-sale receipt exports.
RECEIPT_HEADERS = {
    "shop": "Sklep",
    "receipt_id": "Paragon numer",
    "receipt_time": "Paragon godzina",
    "product_id": "Produkt ID",
    "promo_a": "Promocja A",
    "promo_b": "Promocja B",
    "net_value": "Wartość netto sprzedaży z paragonu",
    "year_month": "Rok i miesiac",
}

# Maps column names to the Polish headers in the catalogue exports.
CATALOGUE_HEADERS = {
    "product_id": "Produkt ID",
    "category_0": "Hierarchia Grupa 0 opis",
    "category_1": "Hierarchia Grupa 1 opis",
    "category_2": "Hierarchia Grupa 2 opis",
    "category_3": "Hierarchia Grupa 3 opis",
}

RECEIPT_LINES_SCHEMA = (
    "shop string, receipt_id string, receipt_time string, product_id bigint, "
    "promo_a string, promo_b string, net_value string, year_month string"
)
CATALOGUE_SCHEMA = "product_id bigint, category_0 string, category_1 string, category_2 string, category_3 string"
STORED_LISTS_SCHEMA = "shop_id bigint, products string"
CSV_DELIVERIES_SCHEMA = "file_id bigint, file_name string, csv_text string"
WORKBOOK_DELIVERIES_SCHEMA = "file_id bigint, file_name string, xlsx_bytes binary"
LINE_FEED_SCHEMA = (
    "scan_id bigint, shop string, receipt_id string, receipt_time string, product_id bigint, "
    "sold_at timestamp_ntz, sent_at timestamp_ntz"
)
