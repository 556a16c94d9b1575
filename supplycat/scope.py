"""Report scope: which tenant, corporations, locations and statuses a catalog covers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """Arguments of the catalogs and reports.

    ``None`` or an empty tuple means "no filter" for a list. The tenant only
    takes effect together with the corporation or location filter, and is
    resolved from the data when left at ``None`` (smallest nonzero tenant id).
    """

    tenant: int | None = 1
    corp_ids: tuple[int, ...] | None = (1000,)
    loc_ids: tuple[int, ...] | None = (100, 101, 102, 103, 104, 105, 106)
    stock_statuses: tuple[int, ...] | None = (1, 2)
    item_statuses: tuple[int, ...] | None = (1, 2)
    chargeable: str | None = None  # "Y", "N" or None for no filter

    def with_(self, **changes) -> "Scope":
        values = {**self.__dict__, **changes}
        return Scope(**values)


DEFAULT_SCOPE = Scope()
