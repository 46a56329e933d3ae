"""Tests for selecting a region's read and write endpoints."""

from fleetkeeper.model import HOSTS, PROBES
from fleetkeeper.operators.topology import select_region_endpoints
from tests.support import to_multiset, host, probe


def test_region_read_and_write_hosts_belong_to_same_cluster(fleet):
    replicas_by_host = {"a0": [], "b0": ["b1"], "b1": []}
    snapshot = fleet(
        db_hosts=[
            host(name, "replica", int(name[1]), cluster=name[0])
            for name in replicas_by_host
        ],
        host_probes=[
            probe(n, name, 0, replica_hosts=replicas_by_host[name])
            for n, name in enumerate(replicas_by_host)
        ],
    )
    endpoints_df = select_region_endpoints(snapshot.read(PROBES), snapshot.read(HOSTS))
    assert to_multiset(endpoints_df) == to_multiset([("US", "b0", "b1", 1)])
