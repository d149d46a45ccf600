"""Customer and cart jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave.operators import carts, customers
from marketweave.plans.common import snapshot
from marketweave.sources.commands import distinct_commands
from marketweave.sources.tables import table_path


def masked_cards(spark: SparkSession, root: str) -> DataFrame:
    return customers.masked_cards(snapshot(spark, root).payment_methods)


def address_book(spark: SparkSession, root: str) -> DataFrame:
    return customers.address_book(snapshot(spark, root).addresses)


def preferred_address(spark: SparkSession, root: str) -> DataFrame:
    return customers.preferred_address(snapshot(spark, root).addresses)


def default_payment(spark: SparkSession, root: str) -> DataFrame:
    return customers.default_payment(snapshot(spark, root).payment_methods)


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return customers.customer_profiles(s.users, s.requests, s.addresses, s.payment_methods)


def account_conflicts(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    regs = distinct_commands(s.commands, ["user.register", "supplier.register"]).select("seq", "op", "body")
    return customers.account_conflicts(regs, s.users, s.suppliers)


def conform_users(spark: SparkSession, root: str) -> DataFrame:
    """Reads the users export as stored, whatever its photo column is called."""
    snapshot(spark, root)
    return customers.conform_users(spark.read.parquet(table_path(root, "users")))


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return carts.cart_lines(s.cart, s.products, s.suppliers)


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return carts.cart_totals(s.cart, s.products)


def checkout_preview(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return carts.checkout_preview(s.users, s.cart, s.products, s.addresses, s.payment_methods)


MASKED_CARDS_SQL = """
SELECT paymentID, userID, name_on_card, '**** **** **** ' || last_four AS masked,
       CAST(expire_month AS VARCHAR) || '/' || CAST(expire_year AS VARCHAR) AS expiry, card_type, is_default
FROM payment_methods
"""

ADDRESS_BOOK_SQL = """
SELECT addressID, userID, full_name, address_line, city, state_region, zip_code, country, is_selected, created_at
FROM addresses
"""

PREFERRED_ADDRESS_CTE = """
preferred AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY userID ORDER BY is_selected DESC, created_at DESC, addressID) AS rn
    FROM addresses) WHERE rn = 1
)
"""

PREFERRED_ADDRESS_SQL = f"""
WITH {PREFERRED_ADDRESS_CTE}
SELECT userID, addressID, full_name, address_line, city, state_region, zip_code, country, is_selected FROM preferred
"""

DEFAULT_PAYMENT_SQL = """
SELECT userID, paymentID, last_four, card_type, expire_month, expire_year FROM (
  SELECT *, row_number() OVER (PARTITION BY userID ORDER BY paymentID) AS rn FROM payment_methods WHERE is_default
) WHERE rn = 1
"""

CUSTOMER_PROFILES_SQL = f"""
WITH {PREFERRED_ADDRESS_CTE},
acc AS (SELECT userID, count(*) AS n FROM requests WHERE status = 'Accepted' GROUP BY userID),
card AS (SELECT userID, arg_min(last_four, paymentID) AS last_four FROM payment_methods GROUP BY userID)
SELECT u.userID,
       CASE WHEN position(' ' IN trim(u.name)) > 0 THEN split_part(trim(u.name), ' ', 1) ELSE trim(u.name) END
         AS first_name,
       CASE WHEN position(' ' IN trim(u.name)) > 0 THEN substr(trim(u.name), position(' ' IN trim(u.name)) + 1)
            ELSE '' END AS last_name,
       u.email, u.phone, CAST(coalesce(acc.n, 0) AS BIGINT) AS accepted_orders,
       card.last_four AS card_last_four, preferred.addressID
FROM users u LEFT JOIN acc USING (userID) LEFT JOIN card USING (userID) LEFT JOIN preferred USING (userID)
"""

ACCOUNT_CONFLICTS_SQL = """
WITH regs AS (
  SELECT DISTINCT ON (seq) seq, op, body FROM commands WHERE op IN ('user.register', 'supplier.register')
),
ok AS (
  SELECT seq, op, lower(trim(body->>'email')) AS email, body->>'phone' AS phone FROM regs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
accounts AS (
  SELECT 'user.register' AS op, email, phone FROM users
  UNION ALL SELECT 'supplier.register', email, phone FROM suppliers
)
SELECT seq, op,
  CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.op = ok.op AND lower(a.email) = ok.email) THEN 'email'
       WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.op = ok.op AND a.phone IS NOT NULL AND a.phone <> ''
                    AND a.phone = ok.phone) THEN 'phone' END AS conflict
FROM ok
"""

CONFORM_USERS_SQL = "SELECT userID, email, name, phone, address, profile_photo AS photo FROM users"

CART_LINES_CTE = """
raw_items AS (
  SELECT userID, unnest(from_json(items, '["JSON"]')) AS j,
         unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos
  FROM cart WHERE CASE WHEN json_valid(items) THEN json_type(items) = 'ARRAY' ELSE false END
),
firsts AS (
  SELECT userID, j->>'productID' AS productID,
         coalesce(TRY_CAST(trim(j->>'quantity') AS INTEGER), 1) AS quantity,
         row_number() OVER (PARTITION BY userID, j->>'productID' ORDER BY pos) AS rn
  FROM raw_items
),
priced AS (
  SELECT f.userID, f.productID, p.name, p.price, f.quantity,
         CAST(p.price * f.quantity AS DECIMAL(21,2)) AS line_total, p.supplierID
  FROM firsts f JOIN products p USING (productID) WHERE f.rn = 1
)
"""

CART_LINES_SQL = f"""
WITH {CART_LINES_CTE}
SELECT c.userID, c.productID, c.name, c.price, c.quantity, c.line_total, s.name AS supplier_name
FROM priced c LEFT JOIN suppliers s USING (supplierID)
"""

CART_TOTALS_SQL = f"""
WITH {CART_LINES_CTE},
t AS (SELECT userID, count(*) AS n, sum(line_total) AS total FROM priced GROUP BY userID)
SELECT c.userID, CAST(coalesce(t.n, 0) AS BIGINT) AS n_lines, CAST(coalesce(t.total, 0) AS DECIMAL(31,2)) AS total
FROM cart c LEFT JOIN t USING (userID)
"""

CHECKOUT_PREVIEW_SQL = f"""
WITH {CART_LINES_CTE}, {PREFERRED_ADDRESS_CTE},
t AS (SELECT userID, count(*) AS n, sum(line_total) AS total FROM priced GROUP BY userID),
card AS (SELECT userID, min(paymentID) AS paymentID FROM payment_methods WHERE is_default GROUP BY userID)
SELECT u.userID, preferred.addressID, card.paymentID, CAST(coalesce(t.n, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(t.total, 0) AS DECIMAL(31,2)) AS orderTotal,
       CAST(coalesce(t.total, 0) + 15.00 AS DECIMAL(32,2)) AS summary
FROM users u LEFT JOIN preferred USING (userID) LEFT JOIN card USING (userID) LEFT JOIN t USING (userID)
"""
