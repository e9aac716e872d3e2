from fleetflow.cli import main

main()
