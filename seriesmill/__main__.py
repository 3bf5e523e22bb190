from seriesmill.cli import main

main()
