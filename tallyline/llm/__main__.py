"""``python -m tallyline.llm <job> ...`` runs one of the corpus jobs."""

from tallyline import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])
