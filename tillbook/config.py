"""Business settings shared by every report.

The values below are the chain's fixed vocabulary: who counts as an
aggregator, which customer is the walk-in counter customer, which modes
belong to which branch and how VAT is included in totals.  They are plain
data so a deployment can pass its own ``Settings`` to any report.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    # Delivery aggregators: their invoices form the Online Sales channel and
    # each has its own ledger column (customer name -> column name).
    aggregators: tuple[str, ...] = ("HUNGER STATION", "KETA", "JAHEZ", "TO YOU")
    aggregator_columns: tuple[tuple[str, str], ...] = (
        ("HUNGER STATION", "hunger_station"),
        ("KETA", "keeta"),
        ("JAHEZ", "jahez"),
        ("TO YOU", "to_you"),
    )
    # The anonymous counter customer, and the older home-delivery customer
    # used by the till-only report's channel rule.
    walkin_customer: str = "Walk-in Customer"
    home_customer: str = "Home Sales Customer"
    # Hour at which a business day starts, per rule set.
    allocation_cutoff: str = "04:00:00"
    precedence_cutoff: str = "04:00:00"
    residual_cutoff: str = "03:00:00"
    ledger_cutoff: str = "03:00:00"
    # VAT rate included in every total (15%).
    vat_rate: Decimal = Decimal("0.15")
    # Branch ledger: each branch's own cash mode and its card modes.
    branch_cash_mode: tuple[tuple[str, str], ...] = (
        ("Saihat", "Cash-Saihat"),
        ("Faisaliya", "Cash-FA"),
        ("Doha", "Cash-Doha"),
    )
    branch_card_modes: tuple[tuple[str, str], ...] = (
        ("Saihat", "Card-SA"),
        ("Saihat", "Card-FA"),
        ("Faisaliya", "Card-FA"),
        ("Doha", "Card-DO"),
        ("Doha", "Card-FA"),
    )
    # Name prefixes that class a payment entry's mode as cash or card.
    entry_cash_prefixes: tuple[str, ...] = ("Cash",)
    entry_card_prefixes: tuple[str, ...] = ("Card", "Mada", "Visa")
    # Channel names and fixed label parts.
    online_channel: str = "Online Sales"
    counter_channel: str = "Counter Sales"
    home_channel: str = "Home Sales"
    credit_label: str = "Credit Sale"
    summary_names: tuple[str, ...] = field(
        default=(
            "Total Cash (Counter + Home)",
            "Total Card (Counter + Home)",
            "Total W/O VAT",
            "Total VAT (15%)",
            "TOTAL",
        )
    )

    @property
    def known_modes(self) -> tuple[str, ...]:
        """Every mode named in the branch maps, cash and card, once each."""
        seen: list[str] = []
        for _, mode in self.branch_cash_mode + self.branch_card_modes:
            if mode not in seen:
                seen.append(mode)
        return tuple(seen)


DEFAULT_SETTINGS = Settings()
