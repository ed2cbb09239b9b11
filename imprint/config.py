"""Column layout of the photo ledger, the observation feeds and the export.

Every operator takes a :class:`Layout`, so the library works for any record
type that carries lists of attachment URLs. :data:`HABITAT_MAPPER` is the
preset for the mosquito habitat observation feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """Names and rules that tie the feed, the ledger and the export together."""

    # Record (observation) identity and the attributes reports group by.
    record_id: str = "MosquitoHabitatMapperId"
    user: str = "Userid"
    measured_at: str = "MeasuredAt"
    source: str = "DataSource"
    organization_id: str = "organizationId"
    organization_name: str = "organizationName"
    latitude: str = "MeasurementLatitude"
    longitude: str = "MeasurementLongitude"

    # Only records submitted through this source are photographed and hashed.
    app_source: str = "GLOBE Observer App"

    # Photo types in priority order, each with the feed column holding its URL list.
    photo_types: tuple[tuple[str, str], ...] = (
        ("LarvaFullBodyPhoto", "LarvaFullBodyPhotoUrls"),
        ("WaterSourcePhoto", "WaterSourcePhotoUrls"),
        ("AbdomenCloseupPhoto", "AbdomenCloseupPhotoUrls"),
    )

    # URL lists are joined with this exact separator; a bare ';' does not split.
    separator: str = "; "
    # A list token containing any of these (case-sensitive) is not a photo.
    placeholder_substrings: tuple[str, ...] = ("null",)
    moderation_substrings: tuple[str, ...] = ("rejected", "pending approval")
    pending_token: str = "pending approval"
    rejected_token: str = "rejected"

    # Ledger columns added by the photo reshape and the hashing step.
    hash_col: str = "ThumbnailSHA256Hash"
    thumb_col: str = "ThumbnailUrl"
    url_col: str = "PhotoUrl"
    type_col: str = "PhotoType"
    batch_col: str = "_batch_id"
    pos_col: str = "_pos"
    # The thumbnail sits next to the original, under this file name.
    thumb_name: str = "thumb.jpg"

    # Text that stands for a missing value in the ledger.
    missing: str = "null"
    # Text that stands for a missing date in the date lookup.
    missing_date: str = "None"

    # Feed property names carry this fragment; it is removed from column names.
    name_fragment: str = "mosquitohabitatmapper"
    # Grid-derived feed properties that the ledger does not keep.
    grid_fields: tuple[str, ...] = ("countryCode", "countryName", "elevation")

    # Date feed: the four dates the export adds, and where the id sits.
    date_fields: tuple[str, ...] = ("measuredDate", "createDate", "updateDate", "publishDate")
    date_id_field: str = "mosquitohabitatmapperMosquitoHabitatMapperId"

    # Export naming: a prefix on every column and shorter coordinate names.
    export_prefix: str = "mhm_"
    export_renames: tuple[tuple[str, str], ...] = (
        ("MeasurementLatitude", "Latitude"),
        ("MeasurementLongitude", "Longitude"),
    )

    # Streaming landings are numbered as days since this date.
    batch_epoch: str = "2025-01-01"

    # The 30 observation attributes of a ledger row, in ledger order, around
    # the PhotoUrl and PhotoType columns the reshape adds.
    ledger_attributes: tuple[str, ...] = field(
        default=(
            "protocol", "DataSource", "MeasuredAt", "PhotoUrl", "PhotoType",
            "WaterSourceType", "WaterSource", "MeasurementLatitude", "MeasurementLongitude",
            "LocationMethod", "LocationAccuracyM", "MosquitoHabitatMapperId", "Userid",
            "LastIdentifyStage", "Genus", "Species", "MosquitoAdults", "MosquitoPupae",
            "LarvaeCount", "MosquitoEggs", "MosquitoEggCount", "Comments",
            "BreedingGroundEliminated", "GlobeTeams", "organizationId", "organizationName",
            "siteId", "siteName", "ExtraData", "MeasurementElevation",
        )
    )

    # Export columns, in the downstream order, before the prefix is added.
    export_columns: tuple[str, ...] = field(
        default=(
            "protocol", "measuredDate", "createDate", "updateDate", "publishDate",
            "organizationId", "organizationName", "siteId", "siteName", "ExtraData",
            "AbdomenCloseupPhotoUrls", "LarvaeCount", "MosquitoEggs", "LocationAccuracyM",
            "MosquitoEggCount", "Comments", "WaterSourcePhotoUrls", "Latitude", "Longitude",
            "MosquitoHabitatMapperId", "BreedingGroundEliminated", "MeasuredAt",
            "MeasurementElevation", "Userid", "Genus", "LocationMethod", "WaterSource",
            "MosquitoAdults", "Species", "MosquitoPupae", "DataSource",
            "LarvaFullBodyPhotoUrls", "LastIdentifyStage", "WaterSourceType", "GlobeTeams",
        )
    )

    @property
    def type_names(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.photo_types)

    @property
    def list_columns(self) -> tuple[str, ...]:
        return tuple(c for _, c in self.photo_types)

    @property
    def drop_substrings(self) -> tuple[str, ...]:
        return self.placeholder_substrings + self.moderation_substrings

    @property
    def ledger_text_columns(self) -> tuple[str, ...]:
        """The 32 text columns of a ledger row, in stored order."""
        return (self.hash_col, self.thumb_col) + self.ledger_attributes

    @property
    def ledger_columns(self) -> tuple[str, ...]:
        """All stored ledger columns: the text columns and the two order columns."""
        return self.ledger_text_columns + (self.batch_col, self.pos_col)

    @property
    def record_attributes(self) -> tuple[str, ...]:
        """Observation attributes of a ledger row (everything but photo columns)."""
        photo = {self.url_col, self.type_col}
        return tuple(c for c in self.ledger_attributes if c not in photo)

    @property
    def export_output_columns(self) -> tuple[str, ...]:
        return tuple(self.export_prefix + c for c in self.export_columns)


HABITAT_MAPPER = Layout()
