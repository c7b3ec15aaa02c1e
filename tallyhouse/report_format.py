"""Configuration of the headings and platform names that identify a report format."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportFormat:
    """Headings and platform names of the reports to extract.

    Attributes:
        headings: Headings that mark a candidate sales page, matched case-insensitively.
        platforms: Names that start a platform section in page text. The first match is used, so
            list each name before any shorter name that is a prefix of it.
        sections: Names that start a platform section in a table.
        default_platform: The platform to use when a sales list does not specify one.
    """

    headings: tuple[str, ...] = (
        "Million-Seller First-Party Titles",
        "Million-Seller House Titles",
        "Million-Seller Titles of HOUSE Products",
    )
    platforms: tuple[str, ...] = ("Zyra 2", "Zyra", "Trivo", "Orbo X", "Duvo", "Orbo")
    sections: tuple[str, ...] = ("Zyra 2", "Zyra")
    default_platform: str = "Zyra"

    def __post_init__(self) -> None:
        for field in ("headings", "platforms", "sections"):
            names = getattr(self, field)
            if isinstance(names, str) or not names or not all(names):
                raise ValueError(
                    f"{field} must list at least one name, and no empty one"
                )
            object.__setattr__(self, field, tuple(names))


DEFAULT_REPORT_FORMAT = ReportFormat()
