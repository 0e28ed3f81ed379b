"""Settings that replace the literals of the hand-run reports."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal


@dataclass(frozen=True)
class ReportSettings:
    """Business rules of the sales reports, fixed for one run.

    vat_rate            VAT added to amounts exported without it (returns, orders, prices).
    tax_item_type       invoice item type of the sales-tax lines, dropped from the reports.
    order_status        order status that counts as invoiced.
    excluded_class      customer class whose prices stay out of both price lists.
    van_channel         price channel of van sales (list M3); excluded from list M0.
    active_status       customer status that gets frequency count 1.
    blocked_status      customer status whose route fields read 'NA'.
    pending_status      customer status dropped from the customer master list.
    house_accounts      customer codes forced into account group ``house_label``.
    distributor_name    text of the rd_name column of the sales reports.
    sellout_token       when set, net sell-out keeps only product codes containing it.
    excluded_return_type  return type left out of net sell-out.
    apply_corrections   drop documents listed in the correction log.
    legacy_marker       text removed from product codes before the price join; None keeps codes.
    unique_price        case price from one row per product (greatest description) instead of
                        joining every standard-list row of the product.
    keep_customer       'earliest' or 'latest' created record per code in the master list.
    """

    vat_rate: Decimal = Decimal("0.12")
    tax_item_type: str = "ITM_SALES_TAX"
    order_status: str = "Invoiced"
    excluded_class: str = "BEV Dealer"
    van_channel: str = "VAN(EXTRUCK)"
    active_status: str = "Active/Approved"
    blocked_status: str = "Blocked/On hold"
    pending_status: str = "Approval On Hold"
    house_accounts: tuple[str, ...] = field(default_factory=tuple)
    house_label: str = "H ACCT"
    distributor_name: str | None = None
    sellout_token: str | None = None
    excluded_return_type: str = "CUSTOMER_RETURN"
    apply_corrections: bool = True
    legacy_marker: str | None = "_old"
    unique_price: bool = False
    keep_customer: str = "earliest"

    @property
    def vat_factor(self) -> Decimal:
        return Decimal(1) + self.vat_rate

    def with_(self, **changes) -> "ReportSettings":
        return replace(self, **changes)


DEFAULT_SETTINGS = ReportSettings()

# The month-end run applies no corrections and keeps legacy codes as exported.
MONTH_END_SETTINGS = ReportSettings(apply_corrections=False, legacy_marker=None)
