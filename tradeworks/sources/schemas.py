"""Declared schemas of the trade tables, their keys and references.

Types follow the source database: money DECIMAL(15,2), weights DECIMAL(10,3),
ids BIGINT, timestamps without time zone.  Reading with these schemas (never
with inference) keeps types stable across files and lets Parquet pushdown
work on typed columns.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TS = "TIMESTAMP_NTZ"

DDL: dict[str, str] = {
    "client_master": f"""
        client_id BIGINT, client_code STRING, client_name STRING, client_name_kr STRING,
        country_code STRING, client_city STRING, port_code STRING, client_address STRING,
        client_tel STRING, client_email STRING, payment_term_code STRING, currency_code STRING,
        client_manager STRING, team_id BIGINT, client_status STRING, client_reg_date DATE,
        created_at {TS}, updated_at {TS}""",
    "buyer_master": f"""
        buyer_id BIGINT, client_id BIGINT, buyer_name STRING, buyer_position STRING,
        buyer_email STRING, buyer_tel STRING, created_at {TS}, updated_at {TS}""",
    "item_master": f"""
        item_id BIGINT, item_code STRING, item_name STRING, item_name_kr STRING, item_spec STRING,
        item_width BIGINT, item_depth BIGINT, item_height BIGINT, item_unit STRING,
        item_pack_unit STRING, item_unit_price DECIMAL(15,2), item_weight DECIMAL(10,3),
        item_hs_code STRING, item_category STRING, item_status STRING, item_reg_date DATE,
        created_at {TS}, updated_at {TS}""",
    "proforma_invoices": f"""
        pi_id BIGINT, pi_code STRING, pi_issue_date DATE, client_id BIGINT, manager_id BIGINT,
        pi_status STRING, pi_delivery_date DATE, pi_incoterms_code STRING, pi_named_place STRING,
        pi_total_amount DECIMAL(15,2), pi_client_name STRING, pi_client_address STRING,
        pi_country STRING, pi_currency_code STRING, pi_manager_name STRING,
        pi_approval_status STRING, pi_request_status STRING, pi_approval_action STRING,
        pi_approval_requested_by STRING, pi_approval_requested_at {TS}, pi_items_snapshot STRING,
        pi_remarks STRING, pi_buyer_name STRING, created_at {TS}, updated_at {TS}""",
    "pi_lines": """
        pi_item_id BIGINT, pi_id BIGINT, item_id BIGINT, pi_item_name STRING, pi_item_qty INT,
        pi_item_unit STRING, pi_item_unit_price DECIMAL(15,2), pi_item_amount DECIMAL(15,2),
        pi_item_remark STRING""",
    "purchase_orders": f"""
        po_id BIGINT, po_code STRING, pi_id STRING, po_issue_date DATE, client_id BIGINT,
        manager_id BIGINT, po_status STRING, po_delivery_date DATE, po_incoterms_code STRING,
        po_named_place STRING, po_source_delivery_date DATE, po_delivery_date_override BOOLEAN,
        po_total_amount DECIMAL(15,2), po_client_name STRING, po_client_address STRING,
        po_country STRING, po_currency_code STRING, po_manager_name STRING,
        po_approval_status STRING, po_request_status STRING, po_approval_action STRING,
        po_approval_requested_by STRING, po_approval_requested_at {TS}, po_items_snapshot STRING,
        po_linked_documents STRING, po_revision_history STRING, po_remarks STRING,
        po_production_route STRING, po_production_assignee_id BIGINT,
        po_shipping_assignee_id BIGINT, po_buyer_name STRING, created_at {TS}, updated_at {TS}""",
    "po_lines": """
        po_item_id BIGINT, po_id BIGINT, item_id BIGINT, po_item_name STRING, po_item_qty INT,
        po_item_unit STRING, po_item_unit_price DECIMAL(15,2), po_item_amount DECIMAL(15,2),
        po_item_remark STRING, po_item_weight DECIMAL(10,3)""",
    "commercial_invoices": f"""
        ci_id BIGINT, ci_code STRING, po_id BIGINT, ci_invoice_date DATE, client_id BIGINT,
        ci_total_amount DECIMAL(15,2), ci_status STRING, ci_client_name STRING,
        ci_client_address STRING, ci_country STRING, ci_currency_code STRING,
        ci_payment_terms STRING, ci_port_of_discharge STRING, ci_buyer STRING,
        ci_items_snapshot STRING, ci_linked_documents STRING, created_at {TS}""",
    "packing_lists": f"""
        pl_id BIGINT, pl_code STRING, po_id BIGINT, pl_invoice_date DATE, client_id BIGINT,
        pl_gross_weight DECIMAL(38,2), pl_status STRING, pl_client_name STRING,
        pl_client_address STRING, pl_country STRING, pl_payment_terms STRING,
        pl_port_of_discharge STRING, pl_buyer STRING, pl_items_snapshot STRING,
        pl_linked_documents STRING, created_at {TS}""",
    "collections": f"""
        collection_id BIGINT, po_id BIGINT, client_id BIGINT, manager_id BIGINT,
        currency_code STRING, collection_sales_amount DECIMAL(15,2), collection_issue_date DATE,
        collection_completed_date DATE, collection_status STRING, created_at {TS},
        updated_at {TS}""",
    "approval_requests": f"""
        approval_request_id BIGINT, approval_document_type STRING, approval_document_id STRING,
        approval_request_type STRING, approval_requester_id BIGINT, approval_approver_id BIGINT,
        approval_comment STRING, approval_reason STRING, approval_status STRING,
        approval_requested_at {TS}, approval_reviewed_at {TS}""",
    "mail_outbox": f"""
        outbox_id BIGINT, event_type STRING, status STRING, document_code STRING, po_code STRING,
        attempts INT, max_attempts INT, next_attempt_at {TS}, processed_at {TS},
        error_message STRING, created_at {TS}, updated_at {TS}""",
    "users": f"""
        user_id BIGINT, employee_no STRING, user_name STRING, user_email STRING, user_role STRING,
        team_id BIGINT, team_name STRING, department_id BIGINT, department_name STRING,
        position_id BIGINT, position_name STRING, position_level INT, user_status STRING,
        created_at {TS}, updated_at {TS}""",
    "shipments": f"""
        shipment_id BIGINT, po_id BIGINT, shipment_order_id BIGINT, client_id BIGINT,
        shipment_request_date DATE, shipment_due_date DATE, shipment_status STRING,
        created_at {TS}, updated_at {TS}""",
    "exchange_rates": """
        rate_id BIGINT, currency_code STRING, rate_date DATE, krw_rate DECIMAL(18,6)""",
    "activities": f"""
        activity_id BIGINT, client_id BIGINT, po_id STRING, activity_author_id BIGINT,
        activity_date DATE, activity_type STRING, activity_title STRING, activity_content STRING,
        activity_priority STRING, activity_schedule_from DATE, activity_schedule_to DATE,
        created_at {TS}, updated_at {TS}""",
}

TABLES: tuple[str, ...] = tuple(DDL)

# Columns that must never be NULL, per table (the source NOT NULL columns).
REQUIRED: dict[str, tuple[str, ...]] = {
    "client_master": ("client_code", "client_id", "client_name", "client_status"),
    "buyer_master": ("buyer_id", "buyer_name", "client_id"),
    "item_master": ("item_code", "item_id", "item_name", "item_status"),
    "proforma_invoices": ("client_id", "manager_id", "pi_code", "pi_id", "pi_issue_date",
                          "pi_status", "pi_total_amount"),
    "pi_lines": ("pi_id", "pi_item_amount", "pi_item_id", "pi_item_name", "pi_item_qty",
                 "pi_item_unit_price"),
    "purchase_orders": ("client_id", "manager_id", "po_code", "po_delivery_date_override",
                        "po_id", "po_issue_date", "po_status", "po_total_amount"),
    "po_lines": ("po_id", "po_item_amount", "po_item_id", "po_item_name", "po_item_qty",
                 "po_item_unit_price"),
    "commercial_invoices": ("ci_code", "ci_id", "ci_invoice_date", "ci_status",
                            "ci_total_amount", "client_id", "po_id"),
    "packing_lists": ("client_id", "pl_code", "pl_id", "pl_invoice_date", "pl_status", "po_id"),
    "collections": ("client_id", "collection_id", "collection_issue_date",
                    "collection_sales_amount", "collection_status", "manager_id", "po_id"),
    "approval_requests": ("approval_approver_id", "approval_document_id",
                          "approval_document_type", "approval_request_id",
                          "approval_request_type", "approval_requester_id", "approval_status"),
    "mail_outbox": ("attempts", "created_at", "document_code", "event_type", "max_attempts",
                    "next_attempt_at", "outbox_id", "status", "updated_at"),
}

# Declared VARCHAR lengths (characters) of the checked text columns.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "client_master": {"client_code": 20, "client_name": 100, "client_tel": 50,
                      "client_email": 255},
    "buyer_master": {"buyer_name": 100, "buyer_email": 255},
    "item_master": {"item_code": 50, "item_name": 100, "item_spec": 200, "item_hs_code": 20},
    "pi_lines": {"pi_item_name": 200},
    "po_lines": {"po_item_name": 200},
    "mail_outbox": {"document_code": 50, "event_type": 50},
}

# Declared foreign keys: (child table, child column, parent table, parent column).
# The PO -> PI link stores the PI code, so it is compared trimmed and case-folded.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("buyer_master", "client_id", "client_master", "client_id"),
    ("proforma_invoices", "client_id", "client_master", "client_id"),
    ("purchase_orders", "client_id", "client_master", "client_id"),
    ("commercial_invoices", "client_id", "client_master", "client_id"),
    ("packing_lists", "client_id", "client_master", "client_id"),
    ("collections", "client_id", "client_master", "client_id"),
    ("pi_lines", "pi_id", "proforma_invoices", "pi_id"),
    ("po_lines", "po_id", "purchase_orders", "po_id"),
    ("commercial_invoices", "po_id", "purchase_orders", "po_id"),
    ("packing_lists", "po_id", "purchase_orders", "po_id"),
    ("collections", "po_id", "purchase_orders", "po_id"),
    ("pi_lines", "item_id", "item_master", "item_id"),
    ("po_lines", "item_id", "item_master", "item_id"),
    ("purchase_orders", "pi_id", "proforma_invoices", "pi_code"),
)

# First column of each table: its id.
ID_COLUMN: dict[str, str] = {t: DDL[t].split()[0] for t in DDL}


def schema(table: str) -> StructType:
    return StructType.fromDDL(" ".join(DDL[table].split()))
