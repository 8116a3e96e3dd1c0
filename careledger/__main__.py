"""Run with `python -m careledger`, or pass this file to `spark-submit`."""

import sys

from careledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
