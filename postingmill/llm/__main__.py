"""Run a corpus operator on the tables in a data directory."""

import argparse

from postingmill.catalog import all_queries
from postingmill.cli import run_cli

if __name__ == "__main__":
    parser = argparse.ArgumentParser("postingmill.llm", description=__doc__)
    run_cli(parser, list(all_queries(["llm"]).values()), None)
