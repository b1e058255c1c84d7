"""Vocabulary and parameters of the feature mart and its reports.

Every literal the jobs compare against lives here, in one frozen object, so a
marketplace with other spellings or thresholds overrides them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


# Order-count segments: (lowest count, highest count or None for open-ended, label).
# Labels are the ones the analysts' reports print; a count outside every range
# is labelled with UNKNOWN_SEGMENT and sorted last.
DEFAULT_SEGMENTS: tuple[tuple[int, int | None, str], ...] = (
    (1, 1, "1 заказ"),
    (2, 5, "2 - 5 заказов"),
    (6, 10, "6 - 10 заказов"),
    (11, None, "11+ заказов"),
)
UNKNOWN_SEGMENT = "Неизвестно"

# Russian month names in the nominative case, January to December.
RUSSIAN_MONTHS: tuple[str, ...] = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)


@dataclass(frozen=True)
class MartConfig:
    """Literal values and parameters shared by every job.

    Status and payment-type values are compared exactly: case and white space
    matter and NULL never matches.
    """

    delivered_status: str = "Доставлено"
    canceled_status: str = "Отменено"
    transfer_type: str = "денежный перевод"
    promo_type: str = "промокод"
    # Number of regions, by distinct delivered or cancelled orders, kept in the mart.
    top_n_regions: int = 3
    # Review scores above max_score were stored on a ten-times scale and are
    # brought back by integer division.
    max_score: int = 5
    score_divisor: int = 10
    # avg_order_rating of a person-region that never rated an order.
    unrated_value: int = -1
    segments: tuple[tuple[int, int | None, str], ...] = DEFAULT_SEGMENTS
    unknown_segment: str = UNKNOWN_SEGMENT
    min_orders: int = 3
    top_k: int = 15
    cohort_year: int = 2023
    month_names: tuple[str, ...] = RUSSIAN_MONTHS

    @property
    def scoped_statuses(self) -> tuple[str, str]:
        return (self.delivered_status, self.canceled_status)


DEFAULT_CONFIG = MartConfig()
