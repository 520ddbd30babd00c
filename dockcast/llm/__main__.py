import sys

from dockcast.cli import main
from dockcast.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
