"""Fixed vocabularies and the canonical product schema."""

from __future__ import annotations

# The 20 product fields in output order, with their Spark types.
PRODUCT_FIELDS = [
    ("codigo", "string"),
    ("nombre_articulo", "string"),
    ("descripcion", "string"),
    ("dimensiones", "string"),
    ("categoria", "string"),
    ("marca", "string"),
    ("modelo", "string"),
    ("linea_producto", "string"),
    ("ean", "string"),
    ("precio_lista", "double"),
    ("moneda", "string"),
    ("precio_sugerido", "double"),
    ("precio_2", "double"),
    ("precio_3", "double"),
    ("iva", "double"),
    ("unidad_medida", "string"),
    ("unidad_precio", "string"),
    ("cantidad_por_caja", "bigint"),
    ("embalaje", "string"),
    ("hoja_origen", "string"),
]
FIELD_NAMES = [name for name, _ in PRODUCT_FIELDS]
PRICE_FIELDS = ["precio_lista", "precio_sugerido", "precio_2", "precio_3"]
# Fields cleaned as free text.
TEXT_FIELDS = [
    "nombre_articulo",
    "descripcion",
    "dimensiones",
    "categoria",
    "marca",
    "modelo",
    "linea_producto",
    "embalaje",
    "hoja_origen",
]

# Helper columns added to every workbook file: the sheet name and the inherited section title.
SHEET_COLUMN = "hoja_origen"
TITLE_COLUMN = "categoria_heredada"

# Header keywords: a cell containing any of them looks like a header cell.
HEADER_KEYWORDS = [
    "codigo", "código", "sku", "modelo", "descripción", "descripcion",
    "precio", "precio_lista", "pvp", "iva", "ean", "marca", "categoría", "categoria",
    "nombre", "artículo", "articulo", "detalle", "denominación", "denominacion",
    "cantidad", "unidad", "peso", "alto", "ancho", "profundidad", "color",
    "talla", "tamaño", "stock", "inventario", "proveedor", "fabricante",
]
# Header bonus words: 3 points for a cell containing any of the first group, 2 for the second.
HEADER_BONUS_CODE = ["ean", "código", "codigo"]
HEADER_BONUS_PRICE = ["precio", "pvp"]
HEADER_SEARCH_ROWS = 50

# Upper-cased code cells that mark a header row repeated inside the data.
REPEATED_HEADER_CODES = ["CODIGO", "CÓDIGO", "CÓD"]

# Brands recognized in sheet names, in order of preference.
DEFAULT_BRANDS = ["EINHELL", "KWB"]

# Product-line keywords of the default (no classifier) enrichment, in the order tried.
ENRICH_KEYWORDS = ["CLASSIC", "PROFESSIONAL", "EXPERT", "PREMIUM", "BASIC", "CAR EXPERT"]
ENRICH_CONFIDENCE = 0.85

# File currency: rows whose words count first, and values of a column that may hold its currency sign.
CURRENCY_FIRST_ROWS = 20
CURRENCY_SAMPLE = 200

# Validation.
MAX_PRICE = 10_000_000
VALID_CURRENCIES = ["ARS", "USD", "EUR", "U$S", "$"]
PASS_MARK = 0.8
# Mapping.
FUZZY_THRESHOLD = 0.8
CLASSIFIER_BATCH = 20
UNMAPPED_LABEL = "No detectado"
