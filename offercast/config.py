"""Configuration for the feature job."""

from dataclasses import dataclass, replace


def _month_to_ordinal(month: int) -> int:
    year, month_of_year = divmod(month, 100)
    if not (1 <= year <= 9999 and 1 <= month_of_year <= 12):
        raise ValueError(f"{month} is not a month in the form yyyyMM")
    return year * 12 + month_of_year - 1


def _ordinal_to_month(ordinal: int) -> int:
    return ordinal // 12 * 100 + ordinal % 12 + 1


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of months (yyyyMM) covered by the features, and the lag window size."""

    first: int = 202305
    last: int = 202312
    window_size: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.window_size <= len(self.months):
            raise ValueError(
                f"a window of {self.window_size} does not fit from {self.first} to {self.last}"
            )

    @property
    def months(self) -> list[int]:
        return [
            _ordinal_to_month(n)
            for n in range(
                _month_to_ordinal(self.first), _month_to_ordinal(self.last) + 1
            )
        ]

    @property
    def scoring_window(self) -> int:
        """The index of the window that ends in the last month."""
        return len(self.months) - self.window_size

    def moved_to(self, last_month: int) -> "Calendar":
        """Return a calendar of the same length that ends in `last_month`."""
        return Calendar(
            _ordinal_to_month(_month_to_ordinal(last_month) - len(self.months) + 1),
            last_month,
            self.window_size,
        )

    def ending_before(self, month: int) -> "Calendar":
        """Return a calendar with the same start that ends one month before `month`."""
        return replace(self, last=_ordinal_to_month(_month_to_ordinal(month) - 1))


@dataclass(frozen=True)
class ProfileConfig:
    """Customer cleaning and outlier settings. Each trim is the fraction removed from each tail."""

    min_age: float = 18
    max_age: float = 90
    unknown_housing: str = "DESCONOCIDO"
    income_trim: float = 0.02
    asset_trim: float = 0.01
    expense_bins: int = 5
    exact_quantiles: bool = True


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for building the training and scoring tables.

    Only label months present in the data are indexed, so a month without labels shifts the later
    ones. Setting `label_months` pins month i to window i and excludes all other months.
    Likewise, a duplicate month shifts a pair's later windows unless `forbid_repeated_months` is set.
    """

    calendar: Calendar = Calendar()
    profile: ProfileConfig = ProfileConfig()
    excluded_products: tuple[str, ...] = ("especial", "digital")
    label_months: tuple[int, ...] | None = None
    forbid_repeated_months: bool = False

    @classmethod
    def from_dict(cls, fields: dict) -> "FeatureConfig":
        """Rebuild a config from its `asdict` output after a JSON round trip."""
        tuple_fields = {
            name: tuple(value)
            for name, value in fields.items()
            if isinstance(value, list)
        }
        calendar = Calendar(**fields["calendar"])
        profile = ProfileConfig(**fields["profile"])
        return cls(**fields | tuple_fields | {"calendar": calendar, "profile": profile})

    def moved_to(self, last_month: int) -> "FeatureConfig":
        return replace(self, calendar=self.calendar.moved_to(last_month))
