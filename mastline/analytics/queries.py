"""Entry points that run the analytics reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from mastline.analytics import comparisons, estimates, quality, series, sites, stations
from mastline.dataset import Dataset
from mastline.plans.entities import unpivot_reports
from mastline.plans.models import CITY_MART, INDICATOR_MART
from mastline.sources.warehouse import Warehouse

STATION_SKETCHES = "analytics.station_sketches"


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate licence rows into one record per station."""
    return stations.build_station_directory(Dataset(spark, data_dir).licences)


def station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct station counts at city, state and national level."""
    dataset = Dataset(spark, data_dir)
    return stations.rollup_station_counts(dataset.licences, dataset.cities)


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's stations by combination of generations."""
    return stations.compute_generation_mix(Dataset(spark, data_dir).licences)


def carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's share of stations per municipality and generation."""
    return stations.compute_market_share(Dataset(spark, data_dir).licences)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cities with no stations, only legacy generations, or no 5G."""
    dataset = Dataset(spark, data_dir)
    return stations.coverage_gaps(dataset.licences, dataset.cities)


def capital_vs_interior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 4G and 5G deployment in each state capital with the rest of the state."""
    return stations.compare_capital_to_interior(
        Dataset(spark, data_dir).without_area_codes(CITY_MART)
    )


def top_cities_by_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest cities of each carrier and generation."""
    dataset = Dataset(spark, data_dir)
    return stations.get_top_cities(dataset.licences, dataset.cities)


def rollout_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly rollout timeline per carrier and generation."""
    return stations.build_rollout_timeline(Dataset(spark, data_dir).licences)


def nearest_rival_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's nearest competitor station within 1 km, as a candidate for site sharing."""
    return sites.find_nearest_competitors(Dataset(spark, data_dir).licences)


def shared_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to a physical site, with the site's station and carrier counts."""
    return sites.cluster_shared_sites(Dataset(spark, data_dir).licences)


def indicator_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned readings in long format, with one value per month, municipality, carrier and indicator."""
    return unpivot_reports(Dataset(spark, data_dir).reports)


def sample_validity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of statistically valid samples per month, state and carrier."""
    return quality.summarize_sample_validity(
        Dataset(spark, data_dir).without_area_codes(INDICATOR_MART)
    )


def validity_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the indicator mart that would be statistically valid at different minimum sample sizes."""
    return quality.compute_validity_sensitivity(
        Dataset(spark, data_dir).without_area_codes(INDICATOR_MART)
    )


def regional_indicator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up valid municipal results to state and national means."""
    return quality.compute_regional_means(
        Dataset(spark, data_dir).without_area_codes(INDICATOR_MART)
    )


def indicator_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each carrier's monthly results across municipalities."""
    return quality.compute_percentiles(Dataset(spark, data_dir).reports)


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers within each municipality, month and indicator."""
    return quality.rank_carriers(Dataset(spark, data_dir).reports)


def indicator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes for every reading."""
    return series.compute_period_changes(Dataset(spark, data_dir).reports)


def indicator_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term linear trend to each quality series."""
    return series.fit_linear_trends(Dataset(spark, data_dir).reports)


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive monthly declines in quality."""
    return series.find_decline_streaks(Dataset(spark, data_dir).reports)


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each series, such as those caused by outages or data entry errors."""
    return series.detect_outliers(Dataset(spark, data_dir).reports)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with missing reports per carrier and municipality."""
    return series.find_reporting_gaps(Dataset(spark, data_dir).reports)


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station counts and latest quality per carrier and municipality."""
    dataset = Dataset(spark, data_dir)
    return comparisons.build_city_scorecard(dataset.licences, dataset.reports)


def quality_station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate quality with network size and 5G share."""
    dataset = Dataset(spark, data_dir)
    return comparisons.correlate_quality_with_stations(
        dataset.licences, dataset.reports
    )


def quality_around_5g_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quality in the six months before and after a carrier's first 5G licence in a municipality."""
    dataset = Dataset(spark, data_dir)
    return comparisons.compare_quality_around_launch(dataset.licences, dataset.reports)


def carrier_adjusted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carrier quality adjusted for municipality effects."""
    return comparisons.compute_adjusted_carrier_quality(
        Dataset(spark, data_dir).reports
    )


def approx_station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per city and generation, then estimate state and national station counts from them."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    warehouse.replace_table(
        STATION_SKETCHES,
        estimates.build_station_sketches(dataset.licences, dataset.cities),
    )
    return estimates.estimate_station_counts(warehouse.table(STATION_SKETCHES))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per carrier and indicator."""
    return estimates.estimate_indicator_quantiles(Dataset(spark, data_dir).reports)


def approx_carrier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the coverage overlap between carriers for each generation."""
    return estimates.estimate_carrier_overlap(Dataset(spark, data_dir).licences)


def station_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of stations for field audits of the register."""
    dataset = Dataset(spark, data_dir)
    return estimates.draw_stratified_sample(dataset.licences, dataset.cities)
