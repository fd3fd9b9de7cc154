import pytest

from streamhealth.feeds import AVAILABILITY, SUCCESS, InvalidComponentError


@pytest.mark.parametrize(
    ("feed", "component", "table", "metric"),
    [
        (AVAILABILITY, "pillar", "w_pillar_raw_streams_15m_a", "ERROR_FREE"),
        (AVAILABILITY, "Pillar", "w_pillar_raw_streams_15m_a", "ERROR_FREE"),
        (AVAILABILITY, "edge", "w_edge_raw_streams_15m_a", "AVAILABILITY"),
        (SUCCESS, "Recorder", "rio_recorder_availability_15m_a", "SUCCESS_RATE"),
    ],
)
def test_maps_component_to_fact_table_and_metric_column(feed, component, table, metric):
    assert (feed.fact_table(component), feed.metric_column(component)) == (
        table,
        metric,
    )


@pytest.mark.parametrize("component", [None, "", "a;b", "edge\n", "é", "../edge"])
def test_fact_table_rejects_invalid_component(component):
    with pytest.raises(InvalidComponentError):
        AVAILABILITY.fact_table(component)
