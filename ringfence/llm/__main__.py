"""Run a corpus job from the command line."""

from ringfence.cli import main
from ringfence.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
