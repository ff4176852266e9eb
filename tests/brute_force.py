"""Naive reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import heapq
from collections import defaultdict
from fractions import Fraction

import numpy as np


def build_adjacency(edges):
    neighbors = defaultdict(set)
    for a, b, *_ in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return neighbors


def label_components(edges):
    neighbors, labels = build_adjacency(edges), {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbors[node]
    return labels


def find_shortest_routes(sources, edges):
    adjacency = defaultdict(list)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    shortest = {}
    queue = sorted((0, source, source) for source in sources)
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = (distance, source)
            for neighbor, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, source, neighbor))
    return shortest


def solve_smoothing(values, edges):
    neighbors = build_adjacency(edges)
    labels = label_components(edges)
    observed_components = {labels[node] for node in labels if values[node] is not None}
    index = {
        node: i
        for i, node in enumerate(n for n in labels if labels[n] in observed_components)
    }
    matrix = np.eye(len(index))
    rhs = np.zeros(len(index))
    for node, i in index.items():
        self_weight = 0 if values[node] is None else 0.5
        rhs[i] = self_weight * (values[node] or 0)
        for neighbor in neighbors[node]:
            matrix[i, index[neighbor]] -= (1 - self_weight) / len(neighbors[node])
    return {**values, **dict(zip(index, np.linalg.solve(matrix, rhs).tolist()))}


def greedy_cover(reach, weights, max_sites):
    weights, selected = dict(weights), []
    while len(selected) < max_sites and reach:
        neg_gain, site = min(
            (-sum(weights.get(t, 0) for t in reach[site]), site) for site in reach
        )
        if neg_gain == 0:
            break
        selected.append((site, -neg_gain))
        for target in reach[site]:
            weights.pop(target, None)
    return selected


def allocate_units_sequentially(recipients, budget):
    allocations = dict.fromkeys(recipients, 0)

    def priority_key(name):
        initial_units, size = map(Fraction, recipients[name])
        return (initial_units + allocations[name]) / size, name

    queue = sorted(map(priority_key, recipients))
    for _ in range(budget):
        name = heapq.heappop(queue)[1]
        allocations[name] += 1
        heapq.heappush(queue, priority_key(name))
    return allocations


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def standardized(matrix):
    has_variance = np.ptp(matrix, axis=0) > 0
    centered = np.where(has_variance, matrix - matrix.mean(axis=0), 0)
    return centered / np.where(has_variance, matrix.std(axis=0), 1)
