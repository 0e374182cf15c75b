"""Brute-force reference implementations of the graph algorithms, using plain Python sets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tests.helpers import connect_duckdb


class ReferenceGraph:
    def __init__(self, ids, relations, label=None):
        self.ids = {vertex for vertex in ids if vertex is not None}
        self.out, self.around = (
            {vertex: set() for vertex in self.ids} for _ in range(2)
        )
        for source, target, relation_type in relations:
            if (
                source in self.ids
                and target in self.ids
                and source != target
                and label in (None, relation_type)
            ):
                self.out[source].add(target)
                self.around[source].add(target)
                self.around[target].add(source)

    @classmethod
    def read(cls, data_dir, label=None):
        connection = connect_duckdb(data_dir)
        ids = [row[0] for row in connection.sql("SELECT id FROM persons").fetchall()]
        return cls(ids, connection.sql("FROM relations").fetchall(), label)

    @staticmethod
    def levels(source, adjacency):
        """Yield each BFS level from ``source`` as a mapping of vertex to shortest-path count."""
        frontier, visited = Counter({source: 1}), {source}
        while frontier:
            yield frontier
            next_frontier = Counter()
            for vertex, path_count in frontier.items():
                next_frontier.update(
                    dict.fromkeys(adjacency[vertex] - visited, path_count)
                )
            frontier = next_frontier
            visited.update(frontier)

    def components(self, adjacency):
        reachable = {
            vertex: set().union(*self.levels(vertex, adjacency)) for vertex in self.ids
        }
        components = {
            vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
            for vertex in self.ids
        }
        return [
            (vertex, min(members), len(members))
            for vertex, members in components.items()
        ]

    def core_numbers(self):
        cores, remaining, k = {}, set(self.ids), 0
        while remaining:
            low_degree = {
                vertex
                for vertex in remaining
                if len(self.around[vertex] & remaining) <= k
            }
            cores.update(dict.fromkeys(low_degree, k))
            remaining -= low_degree
            k += not low_degree
        return [
            (vertex, len(self.around[vertex]), cores[vertex]) for vertex in self.ids
        ]

    def suggestions(self, limit):
        for vertex, contacts in self.around.items():
            mutual_counts = Counter(
                other
                for via in contacts
                for other in self.around[via] - contacts - {vertex}
            )
            top_candidates = sorted(
                mutual_counts.items(), key=lambda item: (-item[1], item[0])
            )[:limit]
            yield from (
                (vertex, rank, *item) for rank, item in enumerate(top_candidates, 1)
            )

    def similar_pairs(self, threshold, min_contacts):
        candidates = sorted(
            vertex for vertex in self.ids if len(self.around[vertex]) >= min_contacts
        )
        for a, b in combinations(candidates, 2):
            overlap = len(self.around[a] & self.around[b])
            union_size = len(self.around[a] | self.around[b])
            if overlap / union_size >= threshold:
                yield a, b, overlap, overlap / union_size

    def betweenness(self):
        shortest_paths = {
            source: {
                vertex: (distance, path_count)
                for distance, level in enumerate(self.levels(source, self.around))
                for vertex, path_count in level.items()
            }
            for source in self.ids
        }
        scores = dict.fromkeys(self.ids, 0.0)
        for a, b in combinations(self.ids, 2):
            for via in (
                shortest_paths[a].keys() - {a, b} if b in shortest_paths[a] else ()
            ):
                if (
                    shortest_paths[a][via][0] + shortest_paths[via][b][0]
                    == shortest_paths[a][b][0]
                ):
                    scores[via] += (
                        shortest_paths[a][via][1]
                        * shortest_paths[via][b][1]
                        / shortest_paths[a][b][1]
                    )
        return scores

    def pagerank(self, iterations, source_ids):
        weights = {
            vertex: (vertex in source_ids) / len(source_ids) for vertex in self.ids
        }
        scores = weights
        for _ in range(iterations):
            dangling_mass = sum(
                score for vertex, score in scores.items() if not self.out[vertex]
            )
            next_scores = {
                vertex: weight * (0.15 + 0.85 * dangling_mass)
                for vertex, weight in weights.items()
            }
            for vertex, targets in self.out.items():
                for target in targets:
                    next_scores[target] += 0.85 * scores[vertex] / len(targets)
            scores = next_scores
        return scores
