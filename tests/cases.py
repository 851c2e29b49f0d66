"""Helper for running the Spark jobs of many small test cases concurrently."""

from concurrent.futures import ThreadPoolExecutor


def run_selected_cases(request, run_case, *param_names):
    """Return a completed ``run_case`` future per selected test case using the calling fixture."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(
        tuple(map(item.callspec.params.get, param_names)) for item in items
    )
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}
